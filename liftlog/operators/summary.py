"""From typed export lines to the weekly summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlog.functions.cleaning import strip_unicode_space
from liftlog.functions.sums import exact_sum
from liftlog.operators.rpe import FILE, finalize_rpe, with_history_rpe, with_session_rpe
from liftlog.operators.sets import complete_sets
from liftlog.schemas import SUMMARY_KEYS

ENRICHED_COLUMNS = [
    "upload_id",
    "row_seq",
    "athlete_id",
    "workout_date",
    "workout_name",
    "exercise_name",
    "set_order",
    "weight",
    "reps",
    "volume",
    "rpe",
    "rpe_was_imputed",
    "week_start",
    "month_start",
    "body_part",
]

SUMS = ["sets", "total_volume", "total_reps", "sum_rpe"]
SUMMARY_COLUMNS = [*FILE, *SUMMARY_KEYS, *SUMS]


def attach_body_part(sets: DataFrame, body_parts: DataFrame) -> DataFrame:
    """Exact, case-sensitive lookup of each set's body part; no match gives null."""
    lookup = body_parts.select("exercise_name", "body_part")
    return sets.join(lookup, "exercise_name", "left")


def enrich_sets(
    typed_lines: DataFrame,
    body_parts: DataFrame,
    default_rpe: float = 7.0,
    entity_cols: Sequence[str] = FILE,
) -> DataFrame:
    """Complete sets with final RPE, imputation flag, volume, calendar buckets and body part.

    ``typed_lines`` is the typed set log of distinct lines. Lines with null keys stay.
    """
    complete = complete_sets(typed_lines)
    history = with_history_rpe(complete, entity_cols)
    filled = finalize_rpe(with_session_rpe(history, entity_cols=entity_cols), default_rpe)
    return attach_body_part(filled, body_parts)


def summarize_sets(enriched: DataFrame, entity_cols: Sequence[str] = FILE) -> DataFrame:
    """One row per file, week, month, body part, workout and exercise, all non-null.

    ``sets`` counts lines; volume, reps and RPE are summed. The grouping keys
    start with the file, week and month, which the session fill already
    partitioned on, so this aggregate needs no further shuffle.
    """
    keyed = enriched.where(
        F.col("week_start").isNotNull()
        & F.col("month_start").isNotNull()
        & F.col("body_part").isNotNull()
        & F.col("workout_name").isNotNull()
        & F.col("exercise_name").isNotNull()
    )
    return keyed.groupBy(*entity_cols, *SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("sets"),
        exact_sum("volume").alias("total_volume"),
        exact_sum("reps").alias("total_reps"),
        exact_sum("rpe").alias("sum_rpe"),
    ).select(*entity_cols, *SUMMARY_KEYS, *SUMS)


def build_summary(
    typed_lines: DataFrame,
    body_parts: DataFrame,
    default_rpe: float = 7.0,
    entity_cols: Sequence[str] = FILE,
) -> DataFrame:
    """Every export file's weekly summary: clean, fill RPE, bucket, attach body part, aggregate.

    Each file is processed alone: every window and group starts with ``entity_cols``. With
    none, ``typed_lines`` is one person's log and needs no ids, only its line positions.
    ``typed_lines`` holds distinct lines (see ``type_export_lines``).
    """
    return summarize_sets(enrich_sets(typed_lines, body_parts, default_rpe, entity_cols), entity_cols)


def summary_changes(summary: DataFrame, uploads: DataFrame) -> DataFrame:
    """Summary rows that each export added, changed or removed against the one before.

    An athlete's exports follow each other by export time, landing time and id; those
    without lines count. Every row is dealt to its own export and to the next one,
    where one aggregate sets old beside new, so the summary is computed once. Sums
    that differ by no more than one part in a billion are the same.
    """
    order = Window.partitionBy("athlete_id").orderBy("exported_at", "landed_at", "upload_id")
    chain = uploads.select(
        "upload_id",
        F.lead("upload_id").over(order).alias("next_id"),
        F.lag("upload_id").over(order).alias("previous_upload_id"),
    )
    sums = F.struct(*SUMS)
    dealt = summary.join(chain.select("upload_id", "next_id"), "upload_id").select(
        "athlete_id",
        *SUMMARY_KEYS,
        sums.alias("sums"),
        F.posexplode(F.array("upload_id", "next_id")).alias("is_old", "upload_id"),
    )
    sides = dealt.where("upload_id is not null").groupBy("upload_id", "athlete_id", *SUMMARY_KEYS).agg(
        F.max(F.when(F.col("is_old") == 0, F.col("sums"))).alias("new"),
        F.max(F.when(F.col("is_old") == 1, F.col("sums"))).alias("old"),
    )
    differs = F.lit(False)
    for name in SUMS:
        new, old = F.col(f"new.{name}"), F.col(f"old.{name}")
        differs |= F.abs(new - old) > 1e-9 * F.greatest(F.abs(new), F.abs(old))
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differs, "changed")
    )
    return (
        sides.withColumn("change", change)
        .where("change is not null")
        .join(chain.select("upload_id", "previous_upload_id"), "upload_id")
        .select("upload_id", "athlete_id", "previous_upload_id", "change", *SUMMARY_KEYS, "new.*")
    )


def unmapped_exercises(complete: DataFrame, body_parts: DataFrame) -> DataFrame:
    """Exercise names of complete lines with no map entry holding a body part.

    The match is exact, so ``bench press (barbell)`` is unmapped when only
    ``Bench Press (Barbell)`` is listed. ``n_lines`` counts complete lines and
    ``n_athletes`` distinct athletes, over all uploads.
    """
    mapped = body_parts.where(F.col("body_part").isNotNull()).select("exercise_name")
    named = complete.where(F.col("exercise_name").isNotNull())
    missing = named.join(mapped, "exercise_name", "left_anti")
    return missing.groupBy("exercise_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("athlete_id").alias("n_athletes"),
    )


def exercise_name_variants(complete: DataFrame, body_parts: DataFrame) -> DataFrame:
    """Spellings of one exercise that differ only in case or outer white space.

    Names are folded (outer white space stripped, lower case); every folded name
    written more than one way gives one row per spelling with its complete lines,
    the athletes using it and whether the body-part map lists that exact
    spelling. Each spelling is its own group everywhere else, so an unlisted
    variant silently drops its athletes' sets from every summary.
    """
    named = complete.where(F.col("exercise_name").isNotNull()).withColumn(
        "folded_name", F.lower(strip_unicode_space("exercise_name"))
    )
    spellings = named.groupBy("folded_name", "exercise_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("athlete_id").alias("n_athletes"),
    )
    multiple = (
        spellings.groupBy("folded_name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    variants = spellings.join(multiple, "folded_name", "left_semi")
    mapped = body_parts.where(F.col("body_part").isNotNull()).select(
        "exercise_name", F.lit(True).alias("mapped")
    )
    with_map = variants.join(mapped, "exercise_name", "left")
    return with_map.select(
        "folded_name", "exercise_name", "n_lines", "n_athletes",
        F.coalesce("mapped", F.lit(False)).alias("mapped"),
    )
