"""Byte ranges for targeted archive downloads.

From the export's kept captures, each record's ``[offset, offset + length)``
becomes a typed 64-bit range (offsets are widened before any addition).
Per-file summaries are plain aggregations; merging touching ranges is a
running maximum within each file, ordered by offset.  An archive file holds
a bounded number of records, so a per-file window stays small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def has_usable_locator() -> Column:
    """A capture names its archive file, a non-negative offset and a positive length."""
    return (
        F.col("warc_filename").isNotNull()
        & F.col("warc_record_offset").isNotNull()
        & F.col("warc_record_length").isNotNull()
        & (F.col("warc_record_offset") >= 0)
        & (F.col("warc_record_length") > 0)
    )


def place_columns() -> list[Column]:
    """A capture's digest and its typed place: filename, offset and length."""
    return [
        F.col("content_digest").alias("digest"),
        F.col("warc_filename").alias("filename"),
        F.col("warc_record_offset").cast("long").alias("offset"),
        F.col("warc_record_length").cast("long").alias("length"),
    ]


def plan_range_fetch(kept: DataFrame) -> DataFrame:
    """Typed byte ranges of the kept captures that carry a usable locator."""
    digest, *place = place_columns()
    return kept.where(has_usable_locator()).select(digest, F.col("url"), *place)


def warc_file_demand(ranges: DataFrame) -> DataFrame:
    """Per archive file: records, bytes, first offset and furthest end."""
    return ranges.groupBy("filename").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("length").cast("long").alias("total_bytes"),
        F.min("offset").cast("long").alias("min_offset"),
        F.max(F.col("offset") + F.col("length")).cast("long").alias("max_end"),
    )


def coalesce_ranges(ranges: DataFrame) -> DataFrame:
    """Merge ranges that touch or overlap within each file into maximal reads.

    A range opens a new merged read when it starts after the greatest end
    seen so far in its file; a running sum of those openings numbers the
    merged reads.
    """
    spans = ranges.select("filename", "offset", (F.col("offset") + F.col("length")).alias("end"))
    by_file = Window.partitionBy("filename").orderBy(F.col("offset"), F.col("end").desc())
    seen = by_file.rowsBetween(Window.unboundedPreceding, -1)
    flagged = spans.withColumn(
        "_opens", F.coalesce(F.col("offset") > F.max("end").over(seen), F.lit(True)).cast("int")
    )
    numbered = flagged.withColumn(
        "_run", F.sum("_opens").over(by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("filename", "_run").agg(
        F.min("offset").cast("long").alias("start"),
        F.max("end").cast("long").alias("end"),
        F.count(F.lit(1)).alias("n_records"),
    ).select(
        "filename", "start", "end", "n_records", (F.col("end") - F.col("start")).alias("bytes_needed")
    )


# Bytes a single ranged-read task should fetch.
DEFAULT_TASK_BYTES = 64 * 1024 * 1024


def fetch_read_plan(ranges: DataFrame, task_bytes: int = DEFAULT_TASK_BYTES) -> DataFrame:
    """Group each file's merged reads into download tasks of about ``task_bytes``.

    Merged reads are taken in offset order; a read joins task
    ``floor(bytes before it in its file / task_bytes)``, so every task but a
    file's last holds at least ``task_bytes`` unless one read alone is larger.
    One row per (filename, task): its reads, records, first start, last end
    and bytes fetched.
    """
    merged = coalesce_ranges(ranges)
    before = F.coalesce(
        F.sum("bytes_needed").over(
            Window.partitionBy("filename").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    return (
        merged.withColumn("task", F.floor(before / F.lit(task_bytes)).cast("long"))
        .groupBy("filename", "task")
        .agg(
            F.count(F.lit(1)).alias("n_reads"),
            F.sum("n_records").cast("long").alias("n_records"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("bytes_needed").cast("long").alias("bytes"),
        )
    )


def fetch_read_plan_sql(kept_sql: str, task_bytes: int = DEFAULT_TASK_BYTES) -> str:
    """Reference SQL (DuckDB): merged reads grouped into bounded download tasks per file."""
    return f"""
WITH m AS ({coalesce_ranges_sql(kept_sql)}),
t AS (SELECT *, CAST(floor(coalesce(sum(bytes_needed) OVER (PARTITION BY filename ORDER BY start
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / {task_bytes}) AS BIGINT) AS task FROM m)
SELECT filename, task, count(*) AS n_reads, CAST(sum(n_records) AS BIGINT) AS n_records, min(start) AS start,
       max("end") AS "end", CAST(sum(bytes_needed) AS BIGINT) AS bytes
FROM t GROUP BY filename, task
"""


def _planned_ranges_sql(kept_sql: str) -> str:
    return f"""
  SELECT content_digest AS digest, url, warc_filename AS filename,
         CAST(warc_record_offset AS BIGINT) AS offset, CAST(warc_record_length AS BIGINT) AS length
  FROM ({kept_sql})
  WHERE warc_filename IS NOT NULL AND warc_record_offset IS NOT NULL AND warc_record_length IS NOT NULL
    AND warc_record_offset >= 0 AND warc_record_length > 0
"""


def plan_range_fetch_sql(kept_sql: str) -> str:
    """Reference SQL (DuckDB): typed ranges of the kept captures given as SQL."""
    return _planned_ranges_sql(kept_sql)


def warc_file_demand_sql(kept_sql: str) -> str:
    """Reference SQL (DuckDB): per-file records, bytes, first offset and furthest end."""
    return f"""
SELECT filename, count(*) AS n_records, CAST(sum(length) AS BIGINT) AS total_bytes,
       min("offset") AS min_offset, max("offset" + length) AS max_end
FROM ({_planned_ranges_sql(kept_sql)}) GROUP BY filename
"""


def coalesce_ranges_sql(kept_sql: str) -> str:
    """Reference SQL (DuckDB): touching or overlapping ranges merged per file."""
    return f"""
WITH s AS (SELECT filename, "offset" AS start, "offset" + length AS e FROM ({_planned_ranges_sql(kept_sql)})),
f AS (SELECT *, CASE WHEN coalesce(start > max(e) OVER w_prev, true) THEN 1 ELSE 0 END AS opens FROM s
      WINDOW w_prev AS (PARTITION BY filename ORDER BY start, e DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
g AS (SELECT *, sum(opens) OVER (PARTITION BY filename ORDER BY start, e DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM f)
SELECT filename, min(start) AS start, max(e) AS "end", count(*) AS n_records, max(e) - min(start) AS bytes_needed
FROM g GROUP BY filename, run
"""
