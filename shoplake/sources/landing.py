"""Readers for the landed tables.

Each table is read with its declared schema; Parquet gives column pruning and
predicate pushdown for free, so readers never select or filter themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.schemas import LANDED


def table_path(location: str, name: str) -> str:
    """Path of one landed table: a Parquet file or folder named ``<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    if name not in LANDED:
        raise KeyError(f"unknown landed table {name!r}; known: {sorted(LANDED)}")
    return spark.read.schema(LANDED[name]).parquet(table_path(location, name))


def columns_as_landed(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One landed table with the columns that its files really have, all files considered."""
    return spark.read.option("mergeSchema", True).parquet(table_path(location, name))


def read_budget_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a budget sheet exported as CSV with a header row."""
    return spark.read.schema(LANDED["shop_budget"]).option("header", True).csv(path)


class Landing:
    """The landed tables of one location, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def read(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.location, name)

    def __getattr__(self, item: str) -> DataFrame:
        name = f"shop_{item}"
        if name in LANDED:
            return self.read(name)
        raise AttributeError(item)
