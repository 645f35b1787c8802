"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import scratch_location


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of corpus tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: what follows survives the loss of any executor and
    never computes ``df`` again.
    """
    spark = df.sparkSession
    where = scratch_location(spark, purpose)
    df.write.parquet(where)
    return spark.read.schema(df.schema).parquet(where)


def chosen(column: str, share: float) -> Column:
    """True for about this share of the values of a column, however small, by their hash."""
    return F.xxhash64(column).cast("double") / 2.0 ** 64 + 0.5 < share


def held_out(doc_id):
    """True for the quarter of the documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
