"""Streaming ingest of export files into stored tables that are merged, never appended twice.

Each stream reads a landing folder of headered CSV files with a declared
all-text schema.  Every micro-batch is merged into a table stored by key
(``wardlake.sources.keyed``) inside ``foreachBatch``.  Merging the same batch
again changes nothing, so a batch replayed after a failure is harmless.
Progress lives in the checkpoint folder, so a restarted query resumes with the
first unprocessed file.  Each batch is reduced with ordinary batch operators
first (map-side combine), which keeps a hospital holding a large share of the
rows from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.text import pad_key
from wardlake.operators.dedupe import keep_smallest_per_key
from wardlake.plans import landing
from wardlake.plans import warehouse as wh
from wardlake.plans.ingest import SCORE_KEY, clean_scores, upsert_table
from wardlake.sources.csv_io import reader_options, restore_empty_text
from wardlake.sources.keyed import merge_keyed, read_keyed, touched_parts
from wardlake.sources.tables import CARE_EXPORT_COLUMNS, PERFORMANCE_EXPORT_COLUMNS


# Files taken at once; what arrives later waits for the next batch.
FILES_PER_BATCH = 1_000
AGE = "file_age"


def hospital() -> tuple[Column]:
    """What decides a reading's partition: all rows of a hospital share one, however its id is written."""
    return (pad_key("facility_id"),)


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_landing(spark: SparkSession, folder: str, columns: Sequence[str], files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of the headered CSV files arriving in ``folder``, every column text.

    ``AGE`` orders the files of a batch, latest first.
    """
    stream = (
        spark.readStream.schema(text_schema(columns))
        .options(**reader_options())
        .option("multiLine", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .csv(folder)
    )
    return restore_empty_text(stream.select("*", (-F.unix_micros("_metadata.file_modification_time")).alias(AGE)))


def _run(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def keep_smallest_readings(spark: SparkSession, path: str, incoming: DataFrame) -> None:
    """Merge ED rows into the stored ones, keeping the smallest row of each reading key."""
    columns, key = incoming.columns, landing.READING_KEY

    def smallest(rows: DataFrame) -> DataFrame:
        return keep_smallest_per_key(rows, key, columns).select(*columns)

    merge_keyed(spark, path, smallest(incoming), hospital(), lambda stored, new: smallest(stored.unionByName(new)))


def performance_upsert(
    spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Keep the Bronze scores table current: each batch of export files is cleaned and upserted.

    Where several files of a batch hold a key, the latest file counts.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = clean_scores(batch, AGE)
        columns = rows.drop(AGE).columns
        latest = keep_smallest_per_key(rows, SCORE_KEY, [AGE, *columns])
        upsert_table(spark, table_path, latest.select(*columns), SCORE_KEY)

    return _run(read_landing(spark, landing_dir, PERFORMANCE_EXPORT_COLUMNS, files_per_batch), merge, checkpoint)


def ed_readings(
    spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Keep the smallest landed ED row per reading key as files arrive (standardize on read)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        keep_smallest_readings(spark, table_path, landing.landing_readings(batch))

    return _run(read_landing(spark, landing_dir, CARE_EXPORT_COLUMNS, files_per_batch), merge, checkpoint)


def standardized_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed survivors, standardized."""
    return landing.standardize_readings(read_keyed(spark, table_path))


def ed_summary(
    spark: SparkSession,
    landing_dir: str,
    reporting_periods: DataFrame,
    survivors_path: str,
    pivot_path: str,
    checkpoint: str,
    fy: int = wh.DEFAULT_FISCAL_YEAR,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Maintain the per-hospital ED pivot of one fiscal year as files arrive.

    Only rows dated in the year's windows are kept as state (the smallest row
    per reading key).  Each batch recomputes the pivot rows of the hospitals it
    touched from their surviving readings and replaces those rows in the
    stored pivot, so a later file can lower or raise a hospital's values.  Only
    the partitions of these hospitals are read.
    """
    keep = wh.window_filter(reporting_periods, [fy])

    def merge(batch: DataFrame, batch_id: int) -> None:
        ed = landing.landing_readings(batch).where(keep).checkpoint(eager=True)
        if ed.isEmpty():
            return
        keep_smallest_readings(spark, survivors_path, ed)
        ccns = ed.select(pad_key("facility_id").alias("ccn")).distinct()
        survivors = read_keyed(spark, survivors_path, touched_parts(ed, hospital()))
        readings = wh.staged_readings(survivors).join(ccns, "ccn", "left_semi")
        rows = wh.ed_summary(wh.windowed_readings(readings, reporting_periods, [fy])).drop(wh.YEAR)
        upsert_table(spark, pivot_path, rows, ("ccn",))

    return _run(read_landing(spark, landing_dir, CARE_EXPORT_COLUMNS, files_per_batch), merge, checkpoint)
