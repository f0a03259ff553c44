"""Reading landed tables with declared schemas.

A data directory holds one Parquet dataset per table (``<dir>/<name>.parquet``,
a file or a partitioned folder).  Filters on ``dt``/``hour``/``event_name`` that
callers add are pushed to the Parquet scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def partition_scan(
    spark: SparkSession,
    data_dir: str,
    name: str,
    dt: str | None = None,
    hour: str | None = None,
    events: Iterable[str] | None = None,
) -> DataFrame:
    """Read one day or hour of a table, limited to the named events."""
    df = read_table(spark, data_dir, name)
    cond: Column = F.lit(True)
    if dt is not None:
        cond = cond & (F.col("dt") == dt)
    if hour is not None:
        cond = cond & (F.col("hour") == hour)
    if events is not None:
        cond = cond & F.col("event_name").isin(list(events))
    return df.where(cond)
