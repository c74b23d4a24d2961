"""WARC archives: writing pages as records, and reading them back by verified boundary chains.

An archive is a plain text write: each row is one record, and the two blank
lines that close a record are the line separator.  Equal payloads of at least
``MIN_REVISIT_BYTES`` bytes are stored once; the others are revisit records
that name the page that holds the payload.

Reading splits the files at the record magic, so that many tasks can share one
file.  A payload may hold that magic too.  Each piece is therefore only a
candidate; its length fields say where its successor must begin.  Pointer
jumping from the start of the file follows these links in a logarithmic number
of steps, and what it doesn't reach is payload.

Defined results: null pages are empty payloads.  Of pages that share a key and
a payload all stay responses.  Extra columns are ignored.  An empty table makes
an archive without records, which reads as an empty table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.session import run_folder

MAGIC = "WARC/1.1\r\n"
CLOSE = "\r\n\r\n"
MIN_REVISIT_BYTES = 1_000
# Bounds what one task holds when it follows the chain of one file.
RECORDS_PER_FILE = 100_000


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html", min_bytes: int = MIN_REVISIT_BYTES, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Store every page as one record in archives under ``folder``."""
    spark = pages.sparkSession
    payload = F.coalesce(F.col(body), F.lit(""))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    large = rows.where(F.octet_length("payload") >= min_bytes).select("id", "digest")
    holders = large.groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(holders, "digest").where("id < holder").distinct()
    stored = run_folder(spark, "revisits")
    revisits.write.parquet(stored)  # a written table has a known size, so that a small one need not be shuffled
    rows = rows.join(spark.read.parquet(stored), ["id", "digest"], "left")
    again = F.col("holder").isNotNull()
    record = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "),
        F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20"),
        F.lit("\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit("\r\nWARC-Payload-Length: "),
        F.octet_length("payload").cast("string"),
        F.when(again, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("holder").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.when(again, "0").otherwise(F.octet_length("payload").cast("string")),
        F.lit(CLOSE),
        F.when(again, "").otherwise(F.col("payload")),
    )
    rows.select(record.alias("value")).write.option("lineSep", CLOSE).option("maxRecordsPerFile", records_per_file).text(folder)


def _field(name: str, value: str) -> Column:
    """A header field, or null."""
    found = F.regexp_extract("header", rf"(?i)(?:^|\r\n){name}: *{value}", 1)
    return F.when(found != "", found)


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """What stands between two magics, with its place: file, block of the file, and row in reading order."""
    return spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), "value"
    )


def follow(size: np.ndarray, need: np.ndarray) -> np.ndarray:
    """Which pieces of one file begin a record.

    ``size`` is each piece's bytes with the magic behind it, ``need`` the bytes
    from a piece to its successor if it is a record, else 0.  The first piece
    is what stands before the first magic: nothing, in an archive.
    """
    n = len(size)
    starts = np.append(0, np.cumsum(size))
    ends = starts[:-1] + need
    place = np.searchsorted(starts, ends)
    leads = (need > 0) & (place <= n)
    leads[leads] = starts[place[leads]] == ends[leads]
    jump = np.append(np.where(leads, place, n), n)
    reached = np.zeros(n + 1, bool)
    reached[1:2] = n > 1 and size[0] == len(MAGIC)
    for _ in range(n.bit_length()):  # each turn doubles the known stretch of the chain
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:-1] & (need > 0) & (ends <= starts[-1])


def _records(pieces: pd.DataFrame) -> pd.DataFrame:
    """The records of one file, and the further pieces of payloads that hold the magic."""
    pieces = pieces.sort_values(["block", "row"], ignore_index=True)
    starts = np.flatnonzero(follow(pieces["size"].to_numpy(), pieces["need"].to_numpy()))
    if not len(starts):
        return pieces.iloc[:0].assign(owner=pd.Series(dtype="int64"))
    pieces = pieces.iloc[starts[0] :]
    owner = starts[np.searchsorted(starts, pieces.index, side="right") - 1]
    return pieces.assign(owner=pieces["row"].loc[owner].to_numpy())


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives under ``folder``: page, payload size and digest, type, and the page it refers to.

    A record that the file ends within is left out, with all that follows it.
    """
    length = F.coalesce("length", F.lit(0))
    columns = "file string, block long, row long, size long, need long, body long, length long, page_id long, record_type string, refers_to long, payload_bytes long, stated string, payload_digest string"
    found = (
        _pieces(spark, folder)
        .withColumn("header", F.substring_index("value", CLOSE, 1))
        .withColumn("body", F.octet_length("header").cast("long") + len(CLOSE))
        .withColumn("length", F.when(F.octet_length("header") < F.octet_length("value"), _field("Content-Length", r"(\d{1,18})").cast("long")))
        .select(
            "file",
            "block",
            "row",
            (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
            F.coalesce(F.col("body") + F.col("length") + len(CLOSE) + len(MAGIC), F.lit(0)).alias("need"),
            "body",
            "length",
            _field("WARC-Record-ID", r"<urn:page:(-?\d{1,19})>").try_cast("long").alias("page_id"),
            _field("WARC-Type", r"(\w+)").alias("record_type"),
            _field("WARC-Refers-To", r"<urn:page:(-?\d{1,19})>").try_cast("long").alias("refers_to"),
            F.coalesce(_field("WARC-Payload-Length", r"(\d{1,18})").cast("long"), length).alias("payload_bytes"),
            _field("WARC-Payload-Digest", r"sha1:([0-9a-f]+)").alias("stated"),
            _digest(F.col("value"), F.col("body"), length).alias("payload_digest"),
        )
    )
    stored = run_folder(spark, "records")
    found.groupBy("file").applyInPandas(_records, columns + ", owner long").write.parquet(stored)
    pieces = spark.read.schema(columns + ", owner long").parquet(stored)
    records = pieces.where("row = owner")
    parts = pieces.where("row <> owner").select("owner").distinct()
    if not parts.isEmpty():
        texts = pieces.join(parts, "owner").select("owner", "row").join(_pieces(spark, folder), "row")
        joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "row", "value"))), lambda x: x["value"]), MAGIC)
        whole = texts.groupBy("owner").agg(joined.alias("value"))
        records = records.join(whole, "owner", "left").withColumn(
            "payload_digest", F.when(F.col("value").isNull(), F.col("payload_digest")).otherwise(_digest(F.col("value"), F.col("body"), length))
        )
    digest = F.when(F.col("record_type") == "revisit", F.col("stated")).otherwise(F.col("payload_digest"))
    return records.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def _digest(value: Column, body: Column, length: Column) -> Column:
    """SHA-1 of the payload in a record's bytes."""
    return F.sha1(F.substring(value.cast("binary"), (body + 1).cast("int"), F.least(length, F.lit(2**31 - 1)).cast("int")))
