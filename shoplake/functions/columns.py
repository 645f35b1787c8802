"""Reusable column expressions.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so the
expression stays inside whole-stage code generation; nothing here runs Python
per row.  Time helpers work on ``TIMESTAMP_NTZ`` wall time and never depend
on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.sources.schemas import DELETED

__all__ = [
    "col_of", "is_live", "utc_wall", "day_start", "week_start", "month_start",
    "ntz_literal", "ts_literal", "date_literal", "midnights_between",
    "hours_between", "seconds_between", "surrogate_key", "band",
    "safe_ratio", "round_half_up", "count_where", "category_name",
]

_EPOCH_NTZ = "1970-01-01 00:00:00"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(flag: str | Column = DELETED) -> Column:
    """True unless the tombstone is true; a NULL tombstone counts as live.

    Written as ``flag IS NULL OR flag = false`` so Parquet can evaluate it
    against row-group statistics.
    """
    c = col_of(flag)
    return c.isNull() | (c == F.lit(False))


def utc_wall(c: str | Column) -> Column:
    """A zoned timestamp as its UTC wall time (``TIMESTAMP_NTZ``).

    Adds the instant's microseconds since the epoch to the NTZ epoch, so the
    result does not depend on ``spark.sql.session.timeZone``.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(c)),
                           F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def day_start(c: str | Column) -> Column:
    """Midnight of the wall-time day, as ``TIMESTAMP_NTZ``."""
    return F.to_date(col_of(c)).cast("timestamp_ntz")


def week_start(c: str | Column) -> Column:
    """Monday 00:00 of the wall-time week, as ``TIMESTAMP_NTZ``."""
    return F.trunc(F.to_date(col_of(c)), "week").cast("timestamp_ntz")


def month_start(c: str | Column) -> Column:
    """First day of the wall-time month at 00:00, as ``TIMESTAMP_NTZ``."""
    return F.trunc(F.to_date(col_of(c)), "month").cast("timestamp_ntz")


def ntz_literal(value: datetime | date) -> Column:
    """A wall-time literal; dates become midnight."""
    if isinstance(value, datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    else:
        text = f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def ts_literal(value: datetime) -> Column:
    """An instant literal (``TIMESTAMP``); naive values are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def date_literal(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def midnights_between(start: str | Column, end: str | Column) -> Column:
    """Number of midnights crossed from ``start`` to ``end`` (negative if reversed)."""
    return F.datediff(F.to_date(col_of(end)), F.to_date(col_of(start))).cast("bigint")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, microseconds kept."""
    return (F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(1e6))


def hours_between(start: str | Column, end: str | Column) -> Column:
    return seconds_between(start, end) / F.lit(3600.0)


def surrogate_key(*parts: str | Column, date_format: str = "yyyy-MM-dd") -> Column:
    """MD5 of the parts joined by ``-``; NULL parts become ``''``.

    Dates print as ``yyyy-MM-dd`` so keys are stable across engines.
    """
    texts = []
    for p in parts:
        c = col_of(p)
        texts.append(F.coalesce(c.cast("string"), F.lit("")))
    # concat_ws would skip NULLs with their separator; parts are coalesced first.
    return F.md5(F.concat_ws("-", *texts))


def band(rules: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """Ordered CASE: the first rule whose predicate holds gives the label."""
    expr = None
    for predicate, label in rules:
        expr = F.when(predicate, F.lit(label)) if expr is None else expr.when(predicate, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` or NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_up(x: Column, scale: int = 0) -> Column:
    """Spark's ``round`` rounds half away from zero on the decimal form."""
    return F.round(x, scale)


def count_where(predicate: Column) -> Column:
    """Rows where the predicate holds (NULL counts as false)."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def category_name(c: str | Column = "category") -> Column:
    """A category in lower case without outer white space; NULL if empty."""
    name = F.lower(F.regexp_replace(col_of(c), r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    return F.when(name != "", name)
