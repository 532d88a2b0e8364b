import hashlib

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from hexloom.functions.keccak import keccak, keccak_digests
from hexloom.operators.definition import Definition, Input

KNOWN_DIGESTS = {
    "": "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470",
    "Transfer(address,address,uint256)": "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
    "Approval(address,address,uint256)": "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925",
}
SHA3_PADDING = 0x06


def test_keccak_column_matches_known_digests_and_preserves_nulls(spark):
    texts = [*KNOWN_DIGESTS, None, *KNOWN_DIGESTS]
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    assert [digest for (digest,) in df.select(keccak(F.col("text"))).collect()] == list(
        map(KNOWN_DIGESTS.get, texts)
    )


@settings(deadline=None, max_examples=30, database=None)
@given(strategies.lists(strategies.text(max_size=300)))
def test_sha3_padding_matches_hashlib_sha3_256(texts):
    texts = texts + ["x" * length for length in (134, 135, 136, 137, 271, 272)]
    expected = ["0x" + hashlib.sha3_256(text.encode()).hexdigest() for text in texts]
    assert keccak_digests(texts, SHA3_PADDING) == expected


def test_function_selector_is_first_four_bytes_of_digest():
    assert (
        Definition.function(
            "transfer", Input("to", "address"), Input("", "uint256")
        ).sig_hash
        == "0xa9059cbb"
    )


@pytest.mark.parametrize(
    "declared", ["uint", "tuple", "(bool, bool)", "bytes33", "bool[x]"]
)
def test_rejects_invalid_or_non_canonical_abi_types(declared):
    with pytest.raises(ValueError):
        Definition.event("Event", Input("value", declared))
