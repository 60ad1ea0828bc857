"""The exercise to body-part lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftlog.schemas import BODY_PART_MAP


def load_body_part_map(body_parts: DataFrame) -> DataFrame:
    """The map as ``(exercise_name, body_part)`` rows, exactly as stored.

    Entries with a null body part are kept. Names must be unique: a repeated name
    fails the job when the rows are computed, because a lookup with two answers
    would multiply sets.
    """
    repeats = F.count(F.lit(1)).over(Window.partitionBy("exercise_name"))
    message = F.concat(F.lit("repeated exercise name in body-part map: "), F.col("exercise_name"))
    # A filter runs whichever columns the caller reads, even for a plain count.
    unique = F.when(F.col("_repeats") > 1, F.raise_error(message).cast("boolean")).otherwise(True)
    return (
        body_parts.select("exercise_name", "body_part", repeats.alias("_repeats"))
        .where(unique)
        .drop("_repeats")
    )


def read_body_part_json(spark: SparkSession, path: str) -> DataFrame:
    """A map stored as one JSON object ``{"exercise": "body part", ...}`` per file."""
    text = spark.read.option("wholetext", True).text(path)
    entries = text.select(F.explode(F.from_json("value", "map<string,string>")).alias("exercise_name", "body_part"))
    return entries.select(*[F.col(f.name).cast(f.dataType) for f in BODY_PART_MAP.fields])
