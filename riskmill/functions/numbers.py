"""Arithmetic SQL expressions that safely handle nulls, extreme values and zeros."""

from riskmill.functions.sql import literal

DOUBLE_BITS = 53


def as_double(value: str) -> str:
    """Cast a number to double, converting NaN to null."""
    return f"nanvl(double({value}), NULL)"


def is_finite(value: str) -> str:
    """Check whether a double is neither NaN nor infinite."""
    return f"(abs({value}) < double('inf'))"


def round_half_even(value: str, places: int) -> str:
    """Round half to even at ``places`` decimal places. Adding 0 normalizes -0.0 to 0.0."""
    return f"(rint(({value}) * 1e{places}) / 1e{places} + 0D)"


def divide_or_null(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce({divide_or_null(numerator, denominator)}, 0D)"


def total(value: str) -> str:
    """Sum ``value``, returning 0 if there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def signed_log(value: str) -> str:
    """Compute ``sign(x) * ln(1 + |x|)``, a monotonic transform that compresses both tails."""
    return f"(signum({value}) * log1p(abs({value})))"


def logistic(margin: str) -> str:
    """Convert log-odds to a probability. Extreme margins saturate to exactly 0 or 1."""
    return f"(1D / (1D + exp(-({margin}))))"


def round_to_significant_bits(value: str, bits: int) -> str:
    """Round a double to ``bits`` significant bits using Veltkamp splitting.

    Rounding is monotonic, so equal results define contiguous buckets of values. There are
    ``2 ** (bits - 1)`` buckets between consecutive powers of two, regardless of the data's scale.
    """
    if bits >= DOUBLE_BITS:
        return value
    scaled = f"({value} * {literal(2.0 ** (DOUBLE_BITS - bits) + 1)})"
    no_overflow = f"abs({value}) < {literal(2.0**960)}"
    return f"IF({no_overflow}, {scaled} - ({scaled} - {value}), {value})"
