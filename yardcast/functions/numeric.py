"""Numeric helpers for null handling, rounding and reduced precision."""

from yardcast.functions.sql import SqlExpr, value_if

_INFINITY = "double('inf')"

# IEEE 754 binary16: fraction bits, minimum normal exponent and smallest magnitude that overflows.
_HALF_FRACTION_BITS = 10
_HALF_MIN_EXPONENT = -14
_HALF_OVERFLOW = 65520


def finite_or_null(value: SqlExpr) -> SqlExpr:
    """Replace NaN and infinite values with null.

    Spark orders NaN above every number, so it would otherwise dominate ``max`` and pass ``>``.
    """
    return value_if(f"abs({value}) < {_INFINITY}", value)


def to_int(value: SqlExpr) -> SqlExpr:
    """Cast a bigint to int, returning null on overflow."""
    return f"try_cast({value} AS int)"


def round_two_decimals(value: SqlExpr) -> SqlExpr:
    """Round to two decimals as NumPy does: scale, round half to even, scale back.

    ``round`` and ``bround`` go through a decimal string and break some ties differently. Adding
    zero normalises negative zero to positive zero.
    """
    return f"(rint(({value}) * 100D) / 100D + 0D)"


def to_half_precision(value: SqlExpr) -> SqlExpr:
    """Round to the nearest 16-bit float, ties to even, and return it as a double."""
    exponent = f"greatest(floor(log2(abs({value}))), {_HALF_MIN_EXPONENT})"
    spacing = f"pow(2D, {exponent} - {_HALF_FRACTION_BITS})"
    return (
        f"if(abs({value}) >= {_HALF_OVERFLOW}, signum({value}) * {_INFINITY},"
        f" rint(({value}) / {spacing}) * {spacing})"
    )
