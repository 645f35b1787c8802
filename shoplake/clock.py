"""The evaluation clock of a build.

Reports with trailing windows (last 90 days, last 4 weeks, recency) and run
stamps never read the wall clock: they take an explicit ``as_of`` date and a
``run_ts`` instant.  When a caller does not give them, ``data_clock`` derives
them from the landed orders, so rebuilding the same snapshot gives the same
result: ``as_of`` is the UTC date of the newest live order and ``run_ts`` is
the following midnight UTC.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import is_live, utc_wall


@dataclass(frozen=True)
class Clock:
    as_of: date
    run_ts: datetime

    @staticmethod
    def at(as_of: date, run_ts: datetime | None = None) -> "Clock":
        if run_ts is None:
            run_ts = datetime.combine(as_of + timedelta(days=1), time(0), tzinfo=timezone.utc)
        elif run_ts.tzinfo is None:
            run_ts = run_ts.replace(tzinfo=timezone.utc)
        return Clock(as_of, run_ts)


def newest_order_date(raw_orders: DataFrame) -> date:
    """UTC date of the newest live order (one scalar aggregate over one column)."""
    newest = (raw_orders.where(is_live())
              .agg(F.max(F.to_date(utc_wall("created_at"))).alias("d")).first()["d"])
    return newest or date(1970, 1, 1)


def data_clock(raw_orders: DataFrame, as_of: date | None = None, run_ts: datetime | None = None) -> Clock:
    """Fill a missing ``as_of`` from the newest live order."""
    return Clock.at(as_of or newest_order_date(raw_orders), run_ts)
