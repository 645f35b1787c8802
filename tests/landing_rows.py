"""Write small hand-made landing tables with the declared schemas (rows are made up for tests)."""

from __future__ import annotations

from datetime import datetime, timezone

from shoplake.sources.schemas import LANDED


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)


def write_table(spark, folder: str, name: str, rows: list[dict]) -> None:
    schema = LANDED[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{name}.parquet")


def write_landing(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    for name in LANDED:
        write_table(spark, folder, name, tables.get(name, []))
    return folder
