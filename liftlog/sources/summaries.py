"""Saved weekly summaries with their types restored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.functions.cleaning import nan_to_null, whole_number_from_text
from liftlog.schemas import SAVED_SUMMARY


def restore_summary_types(summary: DataFrame) -> DataFrame:
    """Saved summary rows typed for trends.

    Fails before producing rows when there is no ``total_reps`` column. Reps text
    becomes a whole number (missing or non-numeric text is 0, values are truncated
    toward zero, an infinite value fails the job); a NaN ``sum_rpe`` becomes null.
    Period columns that are present are parsed as dates. Repeated rows stay.
    """
    if "total_reps" not in summary.columns:
        raise ValueError("summary has no total_reps column")
    out = summary.withColumn("total_reps", whole_number_from_text("total_reps"))
    if "sum_rpe" in out.columns:
        out = out.withColumn("sum_rpe", nan_to_null("sum_rpe"))
    for c in ("week_start", "month_start"):
        if c in out.columns:
            out = out.withColumn(c, F.col(c).cast("date"))
    return out


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Summary CSV data sets (with header) as saved-summary rows of text reps."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = []
    for f in SAVED_SUMMARY.fields:
        if f.name in raw.columns:
            if f.name == "total_reps":
                cols.append(F.col(f.name))
            elif f.dataType.typeName() == "double":
                cols.append(F.col(f.name).try_cast("double").alias(f.name))
            else:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
