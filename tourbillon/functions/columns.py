"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourbillon.sources.schemas import FUNNEL_STAGES

MICROS_PER_DAY = 86_400_000_000

# Full text of a registration time: date, time, optional 1-6 fraction digits.
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_timestamp_text(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.f{1,6}]' as a UTC timestamp; anything else is null.

    The layout is checked on the whole, untrimmed text first; the parse then
    rejects impossible dates (month 13, 30 February, year 0000).
    """
    return F.when(
        text.rlike(_TIMESTAMP_TEXT),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")),
    )


def whole_days(start: Column, end: Column) -> Column:
    """Complete 24-hour periods from ``start`` to ``end`` (floor), as int."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def date_key(ts: Column) -> Column:
    """UTC date of ``ts`` as the integer yyyyMMdd."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def funnel_stage(event_type: Column) -> Column:
    """Stage number 1..5 of an exact funnel event type, else null."""
    expr = None
    for pos, stage in enumerate(FUNNEL_STAGES, start=1):
        expr = (F.when(event_type == stage, F.lit(pos)) if expr is None
                else expr.when(event_type == stage, F.lit(pos)))
    return expr


def keep_years(df: DataFrame, years: Sequence[int] | None, column: str = "year") -> DataFrame:
    """Year filter of the dashboard: None keeps all rows, a list keeps its years.

    An empty list keeps nothing, and rows with a null year survive only when
    there is no filter.
    """
    if years is None:
        return df
    years = list(years)
    if not years:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(years))


def in_years(time: str, years: Sequence[int | None]) -> Column:
    """Whether a timestamp column lies in one of ``years`` (null: it has no time), as ranges that prune files."""
    start = lambda year: F.make_timestamp(*map(F.lit, (year, 1, 1, 0, 0, 0)))
    kept = F.lit(False)
    for year in years:
        kept |= F.col(time).isNull() if year is None else (F.col(time) >= start(year)) & (F.col(time) < start(year + 1))
    return kept


def whole_number_text(value: Column) -> Column:
    """Round half to even to a whole number and add comma thousands separators."""
    return F.format_number(F.bround(value, 0), 0)


def title_stage(event_type: Column) -> Column:
    """'add_to_cart' -> 'Add To Cart'."""
    return F.initcap(F.regexp_replace(event_type, "_", " "))


SEGMENT_LABELS = ("High Value", "Mid Tier", "Occasional", "Dormant")
