"""Exact arithmetic on integers that exceed Spark's 38-digit decimal precision.

A wide integer is stored as a decimal string. For aggregation it is split into three decimal *limbs*,
which the built-in ``sum`` aggregates map-side; carries are propagated once per total.
"""

from hexloom.functions.abi_types import DECIMAL_DIGITS
from hexloom.functions.text import WORD_DIGITS, let

# A word is read in 60-bit parts and written in groups of 19 decimal digits. The sum of a few
# part-by-group products fits in decimal(38,0), and the carry fits in a bigint.
_PART_DIGITS = DECIMAL_DIGITS // 2
_PART_COUNT = 5
_GROUP_DIGITS = 19
_GROUP_COUNT = 4

# Three limbs hold a 78-digit amount, with enough headroom in decimal(38,0) to sum 10^12 amounts.
_LIMB_DIGITS = 26
_LIMB_BASE = 10**_LIMB_DIGITS
_LIMBS = ("low", "mid", "high")


def _part_expr(digits: str, index: int) -> str:
    """Read one part of the hex digits as a bigint; index 0 is the least significant."""
    part = f"string(substr({digits}, {-(index + 1) * _PART_DIGITS}, {_PART_DIGITS}))"
    return f"coalesce(bigint(conv({part}, 16, 10)), 0)"


def _fits_in_digits(digits: str, count: int) -> str:
    """Check that all but the last ``count`` digits are zero."""
    return f"startswith(repeat('0', {WORD_DIGITS}), string(substr({digits}, {-WORD_DIGITS}, {WORD_DIGITS - count})))"


def _group_total_expr(group: int) -> str:
    """Sum the contributions of all ``parts`` to one decimal digit group, before carry propagation."""
    base = 10**_GROUP_DIGITS
    weights = [
        16 ** (_PART_DIGITS * i) // base**group % base for i in range(_PART_COUNT)
    ]
    return " + ".join(
        f"parts[{i}] * {weight}BD" for i, weight in enumerate(weights) if weight
    )


def _long_multiplication_expr(digits: str, plus: str) -> str:
    """Build the decimal string, least significant group first. The accumulator's prefix holds the next carry."""
    totals = ", ".join(map(_group_total_expr, range(_GROUP_COUNT)))
    decimal_text = f"""aggregate(
        array({totals}),
        lpad(string({plus}), {_GROUP_DIGITS}, '0'),
        (text, total) -> concat(
            lpad(string(total + bigint(substr(text, 1, {_GROUP_DIGITS}))), {2 * _GROUP_DIGITS}, '0'),
            substr(text, {_GROUP_DIGITS + 1})),
        text -> trim(LEADING '0' FROM text))"""
    return let(
        "parts",
        f"array({', '.join(_part_expr(digits, i) for i in range(_PART_COUNT))})",
        decimal_text,
    )


def unsigned_text(digits: str, max_digits: int = WORD_DIGITS, plus: str = "0") -> str:
    """Convert up to ``max_digits`` hex digits, passed as binary for cheaper slicing, to a decimal string.

    Each row uses the cheapest method that fits its value: 64-bit conversion, a Spark decimal, or long multiplication.
    """
    text = f"string({_part_expr(digits, 1)} * {16**_PART_DIGITS}BD + ({_part_expr(digits, 0)} + {plus}))"
    if max_digits > DECIMAL_DIGITS:
        text = f"IF({_fits_in_digits(digits, DECIMAL_DIGITS)}, {text}, {_long_multiplication_expr(digits, plus)})"
    return f"IF({plus} = 0 AND {_fits_in_digits(digits, 16)}, conv(string(substr({digits}, -16)), 16, 10), {text})"


def integer_text(
    digits: str, signed: str = "true", max_digits: int = WORD_DIGITS
) -> str:
    """Convert hex digits like ``unsigned_text``, but read them as two's complement when ``signed`` is true."""
    inverted = (
        f"binary(translate(string({digits}), '0123456789abcdef', 'fedcba9876543210'))"
    )
    number = f"""IF({signed} AND string({digits}) >= '8',
        named_struct('sign', '-', 'plus', 1, 'digits', {inverted}),
        named_struct('sign', '', 'plus', 0, 'digits', {digits}))"""
    magnitude = unsigned_text("number.digits", max_digits, "number.plus")
    return let("number", number, f"concat(number.sign, {magnitude})")


def limb_names(name: str) -> list[str]:
    """Return the limb column names for the wide integer ``name``, least significant first."""
    return [f"{name}_{limb}" for limb in _LIMBS]


def to_limbs(text: str, name: str) -> list[str]:
    """Build select expressions that split an unsigned decimal string of up to 78 digits into limbs."""
    return [f"""IF(octet_length({text}) > {i * _LIMB_DIGITS},
            CAST(substr({text}, {-(i + 1) * _LIMB_DIGITS}, {_LIMB_DIGITS}) AS DECIMAL(38, 0)),
            0) AS {limb}""" for i, limb in enumerate(limb_names(name))]


def _carry_expr(limb: str) -> str:
    return f"(({limb} - pmod({limb}, {_LIMB_BASE})) DIV {_LIMB_BASE})"


def limbs_to_decimal_text(name: str) -> str:
    """Propagate carries across summed limbs, which may be negative, and return a decimal string."""
    low, mid, high = limb_names(name)
    magnitude = f"""IF({high} + {_carry_expr(f"{mid} + {_carry_expr(low)}")} < 0,
        named_struct('sign', '-', 'low', 0 - {low}, 'mid', 0 - {mid}, 'high', 0 - {high}),
        named_struct('sign', '', 'low', {low}, 'mid', {mid}, 'high', {high}))"""
    mid_with_carry = f"total.mid + {_carry_expr('total.low')}"
    digits = f"""concat(
        string(total.high + {_carry_expr(mid_with_carry)}),
        lpad(string(pmod({mid_with_carry}, {_LIMB_BASE})), {_LIMB_DIGITS}, '0'),
        lpad(string(pmod(total.low, {_LIMB_BASE})), {_LIMB_DIGITS}, '0'))"""
    decimal_text = let(
        "total",
        magnitude,
        f"concat(total.sign, regexp_replace({digits}, '^0+(?=.)', ''))",
    )
    return f"IF({mid} = 0 AND {high} = 0, string({low}), {decimal_text})"
