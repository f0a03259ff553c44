"""Writing tables: partition overwrite, staged tables and serving exports."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import catalog

UINT32_MAX = 4_294_967_295
# Of event payloads this writes far fewer bytes than the default.
COMPRESSION = "zstd"


def overwrite_partitions(df: DataFrame, path: str, keys: Sequence[str], files_per_partition: int | None = None) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    A ``rebalance`` hint sizes output files by bytes instead of by shuffle
    partitions, so a day is not written as thousands of tiny files."""
    out = df.hint("rebalance", *keys) if files_per_partition is None else df.repartition(files_per_partition, *keys)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def overwrite_day(df: DataFrame, path: str, day: str, keys: Sequence[str]) -> None:
    """Replace all that a day holds, also the partitions that get no rows now."""
    df.drop("day").hint("rebalance", *keys).write.mode("overwrite").partitionBy(*keys).parquet(f"{path}/day={day}")


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Materialise a stage as Parquet and read it back, cutting lineage so a
    later stage restarts from the written table rather than recomputing."""
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return read_written(df.sparkSession, path, df.schema)


def stage_bucketed(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Stage a table in buckets of its keys: windows, aggregates and joins on these
    or more keys read it without a shuffle."""
    spark = df.sparkSession
    buckets, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"staged_{uuid.uuid4().hex}"
    (df.repartition(buckets, *keys).write.mode("overwrite").option("path", path)
     .bucketBy(buckets, *keys).saveAsTable(name))
    return spark.table(name)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written table with the writer's schema, so partition values keep
    their declared types (an hour '00' stays text) and an empty table reads."""
    return spark.read.schema(schema).parquet(path)


def read_partition(spark: SparkSession, path: str, schema, **keys: str) -> DataFrame:
    df = read_written(spark, path, schema)
    for k, v in keys.items():
        df = df.where(F.col(k) == v)
    return df


class ExportMismatch(RuntimeError):
    """The row count of a new version differs from what it should hold."""


def publish_hours(rows: DataFrame, name: str, folder: str, hours: Iterable[tuple[str, str]],
                  expected: int | None = None) -> DataFrame:
    """Replace whole (dt, hour) partitions of a catalog table and return the table.

    The rows go to a new folder and are counted there.  Only then are the hours'
    partitions pointed at it, so readers see an hour as it was or as it is now, a
    failure leaves it as it was, and an hour without rows becomes empty.  Earlier
    versions stay on disk for queries that still read them."""
    spark, version = rows.sparkSession, f"{folder}/{uuid.uuid4().hex}"
    rows.hint("rebalance", "dt", "hour").write.option("compression", COMPRESSION).partitionBy("dt", "hour").parquet(version)
    written = read_written(spark, version, rows.schema).count()
    if expected is not None and written != expected:
        raise ExportMismatch(f"{written} rows written for {name}, {expected} expected")
    catalog.external_table(spark, name, catalog.columns_ddl(rows.schema), folder, ["dt", "hour"])
    catalog.point_partitions(spark, name, {(dt, hour): f"{version}/dt={dt}/hour={hour}" for dt, hour in hours})
    return spark.table(name).select(*rows.columns)


def of_hour(df: DataFrame, dt: str, hour: str) -> DataFrame:
    return df.where((F.col("dt") == dt) & (F.col("hour") == hour))


def serving_export(df: DataFrame, name: str, folder: str, dt: str, hour: str, counters: Sequence[str] = ()) -> DataFrame:
    """Publish one (dt, hour) of ``df`` to a serving table and return the hour as served.

    The hour is staged once.  Its ``counters`` must fit unsigned 32-bit columns,
    and as many rows must reach the serving table as were staged; else the hour
    served before stays.  Rows are written from the executors.
    """
    staged = stage_table(of_hour(df, dt, hour), f"{folder}/staging/{uuid.uuid4().hex}")
    facts = staged.agg(F.count(F.lit(1)).alias("rows"), *[f(c).alias(f"{f.__name__}_{c}") for c in counters for f in (F.min, F.max)]).first()
    for c in counters:
        if facts["rows"] and not 0 <= facts[f"min_{c}"] <= facts[f"max_{c}"] <= UINT32_MAX:
            raise ValueError(f"{c} does not fit an unsigned 32-bit serving column")
    return of_hour(publish_hours(staged, name, f"{folder}/serving", [(dt, hour)], facts["rows"]), dt, hour)


def fill_for_serving(df: DataFrame) -> DataFrame:
    """NULL text becomes '-', NULL numbers 0, so the serving store holds no NULLs."""
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    nums = [f.name for f in df.schema.fields if f.dataType.typeName() in ("long", "integer", "double", "decimal")]
    out = df.na.fill("-", subset=text) if text else df
    for c in nums:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)))
    return out
