"""Incremental table maintenance on immutable Parquet versions.

Each function derives the next state of a target table from its previous
state and a batch; the caller writes that state as a new version.  All of
them are joins and unions that Spark plans as shuffles on the key, so they
scale with the data rather than with driver memory.  Only scalar high-water
marks (one value) are brought to the driver, as literals that Parquet scans
can use for pushdown.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import ntz_literal


class SchemaDriftError(ValueError):
    """The batch's columns differ from the target's."""


class DuplicateKeyError(ValueError):
    """A batch would merge several rows into one existing key."""


class NullKeyError(ValueError):
    """A batch row has a NULL key, which an insert-only load cannot track."""


def high_water_mark(target: DataFrame | None, col: str):
    """Latest value of ``col`` in the target, or None if absent or empty."""
    if target is None:
        return None
    return target.agg(F.max(col).alias("m")).first()["m"]


def replace_by_key(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose key is in the batch, then add every batch row."""
    if target is None:
        return batch
    kept = target.join(batch.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(batch)


def check_same_schema(target: DataFrame, batch: DataFrame) -> None:
    """Fail when column names or types differ (order-insensitive, case-sensitive names)."""
    want = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    got = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
    if want != got:
        raise SchemaDriftError(f"batch columns {got} differ from target columns {want}")


def upsert_by_key(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                  fail_on_schema_change: bool = True) -> DataFrame:
    """Merge a batch on a composite key.

    Fails on schema drift and when a key repeated within the batch also exists
    in the target (a merge could not pick one source row).  Otherwise rows of
    the target whose key is in the batch are replaced by the batch rows.
    """
    if target is None:
        return batch
    check_mergeable(target, batch, keys, fail_on_schema_change)
    return replace_by_key(target, batch.select(*target.columns), keys)


def check_mergeable(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                    fail_on_schema_change: bool = True) -> None:
    """Fail on schema drift, or when a key repeated in the batch already exists in the target."""
    if fail_on_schema_change:
        check_same_schema(target, batch)
    repeated = batch.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    clash = repeated.join(target.select(*keys), list(keys), "left_semi").limit(1).count()
    if clash:
        raise DuplicateKeyError(f"batch repeats keys {list(keys)} that the target already holds")


def require_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Fail when a row has a NULL in a key column."""
    if not batch.where(reduce(or_, [F.col(k).isNull() for k in keys])).isEmpty():
        raise NullKeyError(f"batch has rows with a NULL in {list(keys)}")


def new_keys_only(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not in the target; fails on NULL keys, which could not be tracked."""
    require_keys(batch, keys)
    if target is None:
        return batch
    return batch.join(target.select(*keys).distinct(), list(keys), "left_anti")


def append_new_keys(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add only batch rows whose key is not in the target; target rows never change."""
    new_rows = new_keys_only(target, batch, keys)
    if target is None:
        return new_rows
    return target.unionByName(new_rows.select(*target.columns))


def lookback_start(as_of: date, days: int) -> datetime:
    """Midnight ``days`` days before ``as_of``."""
    return datetime.combine(as_of - timedelta(days=days), datetime.min.time())


def reload_lookback(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                    ts_col: str, as_of: date, days: int = 7) -> DataFrame:
    """Reload source rows created within the lookback window, replacing by key."""
    if target is None:
        return source
    batch = source.where(F.col(ts_col) >= ntz_literal(lookback_start(as_of, days)))
    return replace_by_key(target, batch, keys)
