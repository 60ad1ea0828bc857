"""Tables partitioned by athlete, replaced one athlete at a time.

Writes use dynamic partition overwrite: only the athletes present in the written
rows are replaced and every other athlete's files stay untouched. An athlete
whose new result has no rows is written as a single placeholder row
(``is_placeholder = true``) so that the overwrite still clears its old rows;
readers of the table skip placeholders.

Above the athletes' folders lies a fixed number of buckets, dealt by a hash of the id.
A reader that is after some athletes names their buckets in a filter on the folders, so
the others are not read, however many athletes there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


BUCKETS = 256


def athlete_bucket(key: str = "athlete_id") -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(BUCKETS)).cast("int")


def with_placeholders(
    rows: DataFrame,
    athletes: DataFrame,
    key: str = "athlete_id",
    present: DataFrame | None = None,
) -> DataFrame:
    """``rows`` plus one placeholder row for each athlete in ``athletes`` without rows.

    ``athletes`` may carry extra columns (for example the current upload id); they
    fill the placeholder's matching columns, all other columns are null.
    ``present`` lists the athletes that do have rows when a cheaper plan than
    ``rows`` itself gives them; by default they are taken from ``rows``, so pass
    materialized (checkpointed) rows to avoid computing them twice.
    """
    real = rows.withColumn("is_placeholder", F.lit(False))
    have = (present if present is not None else rows).select(key).distinct()
    empty = athletes.join(have, key, "left_anti")
    fill = []
    for f in rows.schema.fields:
        if f.name in empty.columns:
            fill.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            fill.append(F.lit(None).cast(f.dataType).alias(f.name))
    placeholders = empty.select(*fill, F.lit(True).alias("is_placeholder"))
    return real.unionByName(placeholders)


def write_athlete_table(
    rows: DataFrame,
    path: str,
    sort_cols: Sequence[str] = (),
    key: str = "athlete_id",
    replace_all: bool = False,
) -> None:
    """Replace the athletes present in ``rows`` in the parquet table at ``path``.

    With ``replace_all`` the whole table is replaced instead (a full rebuild).
    Rows are rebalanced by athlete before writing so each athlete's partition gets
    few files; adaptive execution splits an athlete too large for one task.
    """
    out = rows if "is_placeholder" in rows.columns else rows.withColumn("is_placeholder", F.lit(False))
    out = out.withColumn("bucket", athlete_bucket(key)).hint("rebalance", key)
    if sort_cols:
        out = out.sortWithinPartitions("bucket", key, *sort_cols)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy("bucket", key)
        .parquet(path)
    )


def append_athlete_rows(rows: DataFrame, path: str, key: str = "athlete_id") -> None:
    """Add ``rows`` to the table at ``path``, few files for each athlete."""
    out = rows.withColumn("bucket", athlete_bucket(key)).hint("rebalance", key)
    out.write.mode("append").partitionBy("bucket", key).parquet(path)


def stored_for_athletes(
    spark: SparkSession, path: str, schema: T.StructType, athletes: DataFrame, key: str = "athlete_id"
) -> DataFrame:
    """The rows stored at ``path`` for ``athletes``, placeholders included.

    Only the buckets of these athletes are read. Their numbers, at most ``BUCKETS``,
    are the only thing that reaches the driver.
    """
    touched = [r.bucket for r in athletes.select(athlete_bucket(key).alias("bucket")).distinct().collect()]
    table = spark.read.schema(T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(path)
    return table.where(F.col("bucket").isin(touched)).join(athletes.select(key), key, "left_semi").drop("bucket")


def read_athlete_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The rows of an athlete table, placeholders skipped."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    table = reader.parquet(path)
    return table.where(~F.col("is_placeholder")).drop("is_placeholder", "bucket")
