"""Price and volume column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,5)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_price(c: str | Column) -> Column:
    """Vendor double to a five-decimal price, half away from zero; NaN, infinity
    and out-of-range values become NULL."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c).try_cast(PRICE_TYPE)


def to_volume(c: str | Column) -> Column:
    """Vendor volume to a whole number, truncated toward zero (12.9 -> 12)."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c).try_cast("long")


def bar_range(high: str | Column = "high", low: str | Column = "low") -> Column:
    """Exact high - low as DECIMAL(19,5); negative when high is below low."""
    return _col(high) - _col(low)


def range_pct(high: str | Column = "high", low: str | Column = "low") -> Column:
    """(high - low) / low * 100 as a double; NULL when low is 0 or a price is NULL."""
    h, lo = _col(high), _col(low)
    return F.try_divide((h - lo).cast("double"), lo.cast("double")) * F.lit(100.0)


def validity_flags(
    open_: str | Column = "open",
    high: str | Column = "high",
    low: str | Column = "low",
    close: str | Column = "close",
) -> dict[str, Column]:
    """The five price-consistency flags; a flag is NULL when an operand is NULL."""
    o, h, lo, c = _col(open_), _col(high), _col(low), _col(close)
    return {
        "valid_hl": h >= lo,
        "valid_ho": h >= o,
        "valid_hc": h >= c,
        "valid_lo": lo <= o,
        "valid_lc": lo <= c,
    }


def any_flag_false(flags: dict[str, Column]) -> Column:
    """True when some flag is false; NULL flags never count as false."""
    cond = F.lit(False)
    for flag in flags.values():
        cond = cond | F.coalesce(~flag, F.lit(False))
    return cond


def differs(a: str | Column, b: str | Column) -> Column:
    """Values differ, NULL counting as equal to NULL."""
    return ~_col(a).eqNullSafe(_col(b))


def changed_columns(pairs: list[tuple[str, Column, Column]]) -> Column:
    """Comma-separated names of the pairs whose values differ, in the given order."""
    return F.concat_ws(",", *[F.when(differs(a, b), F.lit(name)) for name, a, b in pairs])


def two_decimals(c: str | Column) -> Column:
    """Text with exactly two decimals, rounded half to even from the exact value."""
    return F.bround(_col(c), 2).cast("decimal(38,2)").cast("string")
