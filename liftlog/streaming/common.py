"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from liftlog.sources.tables import table_path


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A landed table read as a stream of parquet files (declared schema).

    The table is ``<tables_dir>/<name>.parquet``, either one file or a folder of
    part files; new files landing there are picked up by later batches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(tables_dir, name)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return len(files) == 1 and files[0].path.rstrip("/").endswith(path.rstrip("/").split("/")[-1])


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: str | None = None) -> None:
    """Create an empty parquet table at ``path`` if nothing is there yet (append of no rows)."""
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
