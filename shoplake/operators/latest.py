"""Reduce replicated rows to the latest version per key.

A key may land several times: exact re-deliveries and newer versions with a
later sync time.  The reduction is an aggregate, not a window: ``max_by`` of
the whole row ordered by sync time is computed partially on the map side, so
a key holding a large share of the rows is combined before the shuffle instead
of being sorted in one task.  Rows equal in key and sync time are identical,
so ties do not change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.schemas import SYNCED


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = SYNCED) -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (columns kept in order)."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    out = (df.groupBy(*keys)
             .agg(F.max_by(packed, F.col(order_col)).alias("_latest"))
             .select(*keys, "_latest.*"))
    return out.select(*df.columns)
