"""Finds credentials in text: known shapes, and strings too random to be words.

Known shapes are assignments such as ``password = ...``, cloud access keys and long
runs of hexadecimal digits. For everything else a battery of randomness tests looks
at each long run of letters and digits. Its alphabet is inferred (hexadecimal,
base 32, lower-case base 36 or base 64), then three tests ask how random it is:

* chi-squared: are the characters as evenly spread as in a random string, or as
  uneven as in written language? This gives the run's p-value.
* runs: does it change between the halves of its alphabet as often as chance would?
* serial correlation: is a character independent of the one before?

A run that fails one of the last two is no secret. The p-values of the others face a
Benjamini-Hochberg threshold over the whole corpus, one for each band of lengths, so
that the many short runs neither hide the long ones nor pass by sheer number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.sources.tables import read_table

ASSIGN = (
    r"(?i)(password|passwd|secret|token|api_?key)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_VALUE_CHARS = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
RUN = r"[A-Za-z0-9+/_-]{20,}"
#: Kinds in the order that decides between spans with the same start.
KINDS = ("assign", "access", "hex", "random")

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
HEX_DIGITS = DIGITS + "abcdef"
#: Chance that two letters of written English are equal; higher in most languages.
LETTERS_EQUAL = 0.0667
#: The encodings a run may be written in, smallest first: pattern, alphabet, and the
#: chance that two characters are equal in language written with those letters.
ENCODINGS = (
    (r"^([0-9a-f]+|[0-9A-F]+)$", HEX_DIGITS, 0.26),
    (r"^[A-Z2-7]+$", LOWER.upper() + "234567", LETTERS_EQUAL),
    (r"^[a-z0-9]+$", DIGITS + LOWER, LETTERS_EQUAL),
    (r"^.*$", LOWER.upper() + LOWER + DIGITS + "+/_-", LETTERS_EQUAL),
)
#: Standard deviations beyond which the runs and serial tests reject randomness.
MOST_DEVIATIONS = 3.0
FALSE_DISCOVERIES = 0.001
#: Steps of -log10 p in a threshold, and the highest step told apart.
STEPS, TOP_STEP = 10, 400
LENGTH_BANDS = 32

SPAN = "struct<start:long,kind:int,end:long,value:string>"


def _codes(run: Column, alphabet: str) -> Column:
    value = F.lower(run) if alphabet == HEX_DIGITS else run
    return F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double"))


def _randomness(run: Column, alphabet: str, equal: float) -> Column:
    """-log10 p of ``run`` being written language; 0 where a test finds an order."""
    k, middle = len(alphabet), (len(alphabet) + 1) / 2
    codes = _codes(run, alphabet)

    def judged(codes: Column) -> Column:
        n = F.size(codes)
        same = F.aggregate(
            F.array_distinct(codes),
            F.lit(0.0),
            lambda total, c: total + F.pow(F.size(F.filter(codes, lambda x: x == c)), F.lit(2.0)),
        )
        after = F.slice(codes, F.lit(2), n)
        before = F.slice(codes, F.lit(1), n - 1)
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        turns = total(
            F.zip_with(before, after, lambda a, b: ((a < middle) != (b < middle)).cast("double"))
        )
        serial = total(F.zip_with(before, after, lambda a, b: (a - middle) * (b - middle)))
        spread = total(F.transform(codes, lambda a: (a - middle) * (a - middle)))
        turns_z = F.abs(turns - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        serial_z = F.abs(serial / F.greatest(spread, F.lit(1.0))) * F.sqrt(n)
        uneven = n * (k * equal - 1)
        chi = same * k / n - n
        below = (k - 1 + uneven - chi) / F.sqrt(2 * (k - 1) + 4 * uneven)
        # The normal tail beyond z is at most exp(-z * z / 2) / 2.
        evidence = (F.pow(below, F.lit(2.0)) / 2 + 0.6931) * 0.4343
        orderly = (turns_z > MOST_DEVIATIONS) | (serial_z > MOST_DEVIATIONS) | (below <= 0)
        return F.when(orderly, 0.0).otherwise(evidence)

    # A one-element array binds the codes once for all tests.
    return F.element_at(F.transform(F.array(codes), judged), 1)


def evidence_step(run: Column) -> Column:
    """How surely ``run`` is random, in steps of -log10 p; 0 without a digit or letter."""
    has = lambda pattern: F.regexp_like(run, F.lit(pattern))
    found = F.when(~has("[0-9]") | ~has("[A-Za-z]"), 0.0)
    for pattern, alphabet, equal in ENCODINGS:
        found = found.when(has(pattern), _randomness(run, alphabet, equal))
    return F.least(F.floor(found * STEPS), F.lit(TOP_STEP)).cast("int")


def _band(run: Column) -> Column:
    return F.least(F.floor(F.log2(F.char_length(run))), F.lit(LENGTH_BANDS - 1)).cast("int")


def random_thresholds(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> list[int]:
    """Lowest accepted evidence step for each band of lengths, over all of ``docs``."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    counts = (
        runs.groupBy(_band(F.col("run")).alias("band"), evidence_step(F.col("run")).alias("step"))
        .count()
        .collect()
    )
    lowest = [TOP_STEP + 1] * LENGTH_BANDS
    for band in {r.band for r in counts}:
        own = sorted(((r.step, r["count"]) for r in counts if r.band == band), reverse=True)
        every, above = sum(n for _, n in own), 0
        for step, n in own:
            above += n
            if step and every * 10 ** (-step / STEPS) <= rate * above:
                lowest[band] = step
    return lowest


def _located(text: Column, pattern: str, kind: int) -> Column:
    """Places of all matches, from the lengths of the matches and what lies between."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        pairs = F.zip_with(between, found, lambda gap, m: F.struct(gap.alias("gap"), m.alias("match")))
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + F.char_length(pair["gap"])
            end = begin + F.char_length(pair["match"])
            span = F.struct(
                begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["match"].alias("value")
            )
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        spans = F.aggregate(pairs, start, step, lambda state: state["spans"])
        return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(f"array<{SPAN}>"))

    return F.element_at(F.transform(F.array(matches), placed), 1)


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, kind, end, value), by start.

    ``kind`` is a place in ``KINDS``; places are code points from 0, ends exclusive.
    Random runs never overlap the spans of known shapes. Null text counts as empty
    and has no secrets; repeated rows get equal spans; other columns stay as they
    are, but for one named ``secrets``, which is replaced.
    """
    accepted = F.array(*map(F.lit, random_thresholds(docs, rate)))
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select(F.struct(*(c for c in docs.columns if c != "secrets")).alias("doc"), text.alias("text"))
    text = F.col("text")
    assigned = F.filter(
        _located(text, ASSIGN, 0),
        lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGN, 2)) >= ASSIGN_VALUE_CHARS,
    )
    shaped = read.select(
        "doc",
        F.concat(assigned, _located(text, ACCESS, 1), _located(text, HEX, 2)).alias("shaped"),
        F.filter(
            _located(text, RUN, 3),
            lambda s: evidence_step(s["value"]) >= F.get(accepted, _band(s["value"])),
        ).alias("random"),
    )
    free = F.filter(
        "random",
        lambda r: ~F.exists("shaped", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])),
    )
    return shaped.select("doc.*", F.array_sort(F.concat("shaped", free)).alias("secrets"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by known shape, and all spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs)
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])),
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``.

    Overlapping secrets become one mark. A column ``n_chars`` is brought up to date.
    Texts without secrets, null ones included, stay as they are.
    """
    text = F.col("text")
    part = lambda start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        apart = (span["start"] >= state["at"]) & (span["end"] > span["start"])
        parts = F.concat(state["parts"], F.array(part(state["at"], span["start"]), F.lit(mark)))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, parts).otherwise(state["parts"]).alias("parts"),
        )

    cleaned = F.aggregate(
        "secrets",
        start,
        step,
        lambda s: F.concat(F.array_join(s["parts"], ""), part(s["at"], F.char_length(text).cast("long"))),
    )
    found = find_secrets(docs).withColumn("text", F.when(F.size("secrets") > 0, cleaned).otherwise(text))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.char_length("text").cast("long"))
    return found.drop("secrets")
