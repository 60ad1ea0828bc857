"""Web captures as WARC archives, written and read back by Spark.

Each capture is three records: the request, the response with its payload (or a
revisit that refers to an earlier response with the same payload) and metadata. The
request and the metadata name the response in their concurrent-to header; joining on
it assembles one nested row per capture.

Archives are gzipped text files whose line separator is the empty line that ends a
record, so any file system that Spark writes to will do. Reading splits files at the
version line and then trusts Content-Length alone: a payload may hold that line too.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.sources.tables import read_table
from liftlog.workspace import new_run_dir

#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 1000
VERSION = "WARC/1.1\r\n"
BREAK = "\r\n"
RECORD_END = "\r\n\r\n"
FETCHED_AT = "2020-01-01T00:00:00Z"
CAPTURE = "urn:capture:"

RECORD = (
    "record_id string, type string, target_uri string, concurrent_to string, refers_to string, "
    "payload_digest string, block binary"
)
HEADERS = {
    "warc-record-id": "record_id",
    "warc-type": "type",
    "warc-target-uri": "target_uri",
    "warc-concurrent-to": "concurrent_to",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "payload_digest",
}


def _record(kind: Column, headers: dict[str, Column], block: Column) -> Column:
    """The text of one record; headers without a value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)) for name, value in headers.items()]
    return F.concat(
        F.concat(F.lit(f"{VERSION}WARC-Type: "), kind, F.lit(BREAK)),
        F.lit(f"WARC-Date: {FETCHED_AT}{BREAK}"),
        *(F.coalesce(line, F.lit("")) for line in lines),
        F.concat(F.lit("Content-Length: "), F.octet_length(block), F.lit(RECORD_END)),
        block,
    )


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Writes the captures of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Of equal payloads of at least ``revisit_bytes`` bytes, the one with the largest
    ``page_id`` is stored and the others refer to it. Null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    read = pages.select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("none")).alias("capture"),
        F.col("page_id").cast("long"),
        F.regexp_replace("url", r"\s", "").alias("url"),
        payload.alias("payload"),
        F.when(F.octet_length(payload) >= revisit_bytes, F.sha2(payload, 256)).alias("key"),
    )
    stored = (
        read.where("key is not null")
        .groupBy("key")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("key", "stored")
    )
    revisits = F.col("stored") != F.coalesce("page_id", F.lit(-1))
    size = F.octet_length("payload")
    name = F.concat(F.lit(f"<{CAPTURE}"), F.col("capture"), F.lit(">"))
    part = lambda kind: F.concat(F.lit(f"<{CAPTURE}"), "capture", F.lit(f":{kind}>"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        size,
        F.lit(RECORD_END),
    )
    request = _record(
        F.lit("request"),
        {
            "WARC-Record-ID": part("request"),
            "WARC-Concurrent-To": name,
            "WARC-Target-URI": F.col("url"),
            "Content-Type": F.lit("application/http; msgtype=request"),
        },
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{RECORD_END}")),
    )
    response = _record(
        F.when(revisits, "revisit").otherwise("response"),
        {
            "WARC-Record-ID": name,
            "WARC-Target-URI": F.col("url"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1(F.col("payload").cast("binary"))),
            "WARC-Refers-To": F.when(
                revisits, F.concat(F.lit(f"<{CAPTURE}"), F.col("stored").cast("string"), F.lit(">"))
            ),
            "WARC-Profile": F.when(
                revisits,
                F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ),
            "Content-Type": F.lit("application/http; msgtype=response"),
        },
        F.when(revisits, http).otherwise(F.concat(http, "payload")),
    )
    metadata = _record(
        F.lit("metadata"),
        {
            "WARC-Record-ID": part("metadata"),
            "WARC-Concurrent-To": name,
            "Content-Type": F.lit("application/warc-fields"),
        },
        F.concat(
            F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(BREAK)), F.lit("")),
            F.concat(F.lit("payload-length: "), size.cast("string"), F.lit(BREAK)),
        ),
    )
    captures = read.join(stored, "key", "left").select(
        F.concat_ws(RECORD_END, request, response, metadata).alias("value")
    )
    captures.write.text(path, compression="gzip", lineSep=RECORD_END)


def _parse(record: bytes) -> tuple[dict[str, str], bytes, int]:
    """Headers, the block as far as it is there, and how many bytes it lacks."""
    head, _, block = record.partition(RECORD_END.encode())
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split(BREAK))
    headers = {name.strip().lower(): value.strip() for name, _, value in lines}
    length = int(headers["content-length"])
    return headers, block[:length], length - len(block)


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts: list[bytes] = []
    lacking, file = 0, None
    for batch in batches:
        rows = []
        for part, name in zip(batch["part"], batch["file"], strict=True):
            if lacking > 0:
                if name != file:
                    raise ValueError(f"{file} ends inside a record")
                parts.append(part)
                lacking -= len(VERSION) + len(part)
            elif part:
                parts, file = [part], name
                lacking = _parse(part)[2]
            else:
                continue
            if lacking <= 0:
                headers, block, _ = _parse(VERSION.encode().join(parts))
                rows.append({own: headers.get(name, None) for name, own in HEADERS.items()} | {"block": block})
        yield pd.DataFrame(rows, columns=[*HEADERS.values(), "block"])
    if lacking > 0:
        raise ValueError(f"{file} ends inside a record")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``; a cut-off file fails the job."""
    parts = spark.read.text(path, lineSep=VERSION)
    return parts.select(
        F.col("value").cast("binary").alias("part"), F.input_file_name().alias("file")
    ).mapInPandas(_records, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit with its request and metadata nested beside it.

    A capture without request or metadata has null there; of several that name the
    same response one is taken, so repeated records never multiply captures.
    """
    fields = F.struct("record_id", "target_uri", F.col("block").alias("block"))
    beside = lambda kind: (
        records.where(F.col("type") == kind)
        .select(F.col("concurrent_to").alias("capture_id"), fields.alias(kind))
        .dropDuplicates(["capture_id"])
    )
    http_end = F.instr(F.col("block").cast("string"), RECORD_END)
    payload = F.substring("block", http_end + len(RECORD_END), F.octet_length("block"))
    answers = records.where("type in ('response', 'revisit')").select(
        F.col("record_id").alias("capture_id"),
        F.struct(
            "type", "target_uri", "refers_to", "payload_digest", payload.alias("payload")
        ).alias("response"),
    )
    return answers.join(beside("request"), "capture_id", "left").join(
        beside("metadata"), "capture_id", "left"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to archives and read back: size, digest and record type."""
    path = new_run_dir(spark, "web-archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    captures = assemble_captures(read_archives(spark, path))
    field = lambda name: F.regexp_extract(
        F.col("metadata.block").cast("string"), rf"(?m)^{name}: (\d+)", 1
    ).try_cast("long")
    response = F.col("response")
    full = response["type"] == "response"
    return captures.select(
        field("page-id").alias("page_id"),
        F.when(full, F.octet_length(response["payload"]))
        .otherwise(field("payload-length"))
        .cast("long")
        .alias("payload_bytes"),
        F.when(full, F.sha1(response["payload"]))
        .otherwise(F.substring_index(response["payload_digest"], ":", -1))
        .alias("payload_digest"),
        response["type"].alias("record_type"),
        F.regexp_extract(response["refers_to"], r"(\d+)>$", 1).try_cast("long").alias("refers_to"),
    )
