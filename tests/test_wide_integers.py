import itertools
import random
from decimal import Decimal

from hexloom.functions.wide_integers import (
    integer_text,
    limb_names,
    limbs_to_decimal_text,
    to_limbs,
    unsigned_text,
)
from tests.builders import encode_word
from tests.compare import assert_same_rows


def test_words_convert_to_exact_decimal_strings_and_round_trip_through_limbs(spark):
    rng = random.Random(0)
    boundaries = [
        *(2**power for power in range(257)),
        *(10**power for power in range(78)),
    ]
    numbers = {
        (sign * boundary + offset) % 2**256
        for boundary in boundaries
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    }
    numbers |= {rng.getrandbits(rng.randint(1, 256)) for _ in range(2000)}
    decoded_df = spark.createDataFrame(
        [(encode_word(number).encode(),) for number in numbers], "word binary"
    ).selectExpr(
        f"{unsigned_text('word')} AS unsigned", f"{integer_text('word')} AS signed"
    )
    round_trip_df = decoded_df.selectExpr("*", *to_limbs("unsigned", "n")).selectExpr(
        "unsigned", "signed", limbs_to_decimal_text("n")
    )
    assert_same_rows(
        round_trip_df,
        [(str(n), str(n - 2**256 if n >= 2**255 else n), str(n)) for n in numbers],
    )


def test_propagates_carries_across_mixed_sign_limbs(spark):
    magnitudes = [0, 1, 10**26 - 1, 10**26, 10**26 + 1, 9 * 10**37 + 12345]
    limb_triples = list(
        itertools.product(
            {sign * magnitude for magnitude in magnitudes for sign in (1, -1)}, repeat=3
        )
    )
    schema = ", ".join(f"{name} decimal(38,0)" for name in limb_names("total"))
    limbs_df = spark.createDataFrame(
        [tuple(map(Decimal, limbs)) for limbs in limb_triples], schema
    )
    expected = [
        (str(low + mid * 10**26 + high * 10**52),) for low, mid, high in limb_triples
    ]
    assert_same_rows(limbs_df.selectExpr(limbs_to_decimal_text("total")), expected)
