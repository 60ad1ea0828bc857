"""Parquet tables of a warehouse folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlog.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir`` (``<tables_dir>/<name>.parquet``).

    Known tables are read with their declared schema, never inferred; a column the
    schema names must exist in the files.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    path = table_path(tables_dir, name)
    if schema is not None:
        missing = set(schema.names) - set(spark.read.parquet(path).columns)
        if missing:
            raise ValueError(f"{name} has no column {', '.join(sorted(missing))}")
        reader = reader.schema(schema)
    return reader.parquet(path)
