"""What each crawl changes in the export, published as a log that readers follow.

Crawls arrive below the index root, each put in place whole.  A run takes all that is new as one micro-batch,
which may hold several crawls, and compares it with the stored export:

    <out>/changes/batch_id=<n>/attempt=<id>/     digests whose best capture changed, with the crawl that changed it
    <out>/snapshots/batch_id=<n>/attempt=<id>/   the whole export after that batch

The stored export is the newest snapshot and the changes after it, so neither a run nor a reader goes through the
log from its beginning.  Both hold the values by which captures are ranked, from which a reader makes the lines, so that
no value is shuffled or stored twice.  A batch that is replayed after a stop finds its finished attempt and writes nothing.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cdxforge.functions.cdx import CDX_RECORD_SQL, cdx_fields_of, cdx_json
from cdxforge.operators.dedup import rank_struct, ranked_values, tail_for, tail_order_sql
from cdxforge.operators.filters import (
    DEFAULT_MIMES,
    DEFAULT_STATUSES,
    DEFAULT_SUBSET,
    filter_complete_captures,
    filter_detected_mime,
    filter_fetch_status,
)
from cdxforge.operators.matching import match_domains, normalize_domains
from cdxforge.plans.export import EXPORT_COLUMNS, qualifying_captures_sql
from cdxforge.schemas import CDX_COLUMNS, INDEX_SCHEMA
from cdxforge.sources.workspace import completed_attempts, list_dirs, new_attempt

_BATCH = "batch_id="


def _line(best: Column, digest: Column) -> Column:
    """The export's line of a digest's ranked capture."""
    values = ranked_values(best, EXPORT_COLUMNS) | {"content_digest": digest}
    return cdx_json(dict(zip(CDX_COLUMNS, cdx_fields_of(values.__getitem__, T.TimestampType()))))


def _finished(spark: SparkSession, folder: str, after: int = -1, before: int | None = None) -> dict[int, str]:
    """One finished attempt per batch number greater than ``after`` and less than ``before``."""
    numbers = sorted(int(name[len(_BATCH) :]) for name in list_dirs(spark, folder) if name.startswith(_BATCH))
    wanted = [n for n in numbers if n > after and (before is None or n < before)]
    attempts = {n: completed_attempts(spark, f"{folder}/{_BATCH}{n}") for n in wanted}
    return {n: done[0] for n, done in attempts.items() if done}


def stored_export(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """content_digest and ``best``, its capture's rank, after the batches less than ``before``; None without any."""
    snapshots = _finished(spark, f"{out}/snapshots", before=before)
    last = max(snapshots, default=-1)
    changes = _finished(spark, f"{out}/changes", last, before)
    paths = ([snapshots[last]] if snapshots else []) + list(changes.values())
    # Logs of earlier versions hold the line too.
    rank = F.col("best").dropFields("cdx_record").alias("best")
    entries = [spark.read.parquet(path).select("content_digest", rank) for path in paths]
    if not entries:
        return None
    # A digest's rank only ever improves, so the best of its entries is the newest.
    return reduce(DataFrame.union, entries).groupBy("content_digest").agg(F.min("best").alias("best"))


def changes_by_crawl(captures: DataFrame, stored: DataFrame | None) -> DataFrame:
    """crawl, content_digest, change and best of every digest that a crawl improves, crawls in ascending order.

    ``change`` is 'new' or 'replaced', or NULL where a better capture has the same line as the one before.
    Each task forwards one row per crawl and digest, so a digest has no more rows than there are crawls.
    """
    found = captures.groupBy("crawl", "content_digest").agg(F.min(rank_struct(captures)).alias("best"))
    if stored is not None:
        found = found.unionByName(stored.withColumn("crawl", F.lit(None).cast("string")))
    in_order = Window.partitionBy("content_digest").orderBy(F.col("crawl").asc_nulls_first())
    running = found.withColumn("best", F.min("best").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    compared = running.withColumn("_before", F.lag("best").over(in_order))
    line, line_before = (_line(F.col(c), F.col("content_digest")) for c in ("best", "_before"))
    change = F.when(F.col("_before").isNull(), "new").when(line_before != line, "replaced")
    improved = compared.where(F.col("crawl").isNotNull() & ~F.col("best").eqNullSafe(F.col("_before")))
    return improved.select("crawl", "content_digest", change.alias("change"), "best")


def publish_batch(captures: DataFrame, batch_id: int, domain_list: DataFrame, out: str, snapshot_every: int) -> None:
    """Write a batch's changes, and after every ``snapshot_every`` batches a snapshot; what is finished stays."""
    spark = captures.sparkSession
    if not completed_attempts(spark, f"{out}/changes/{_BATCH}{batch_id}"):
        eligible = filter_complete_captures(filter_detected_mime(filter_fetch_status(captures, DEFAULT_STATUSES), DEFAULT_MIMES))
        matched = match_domains(eligible, normalize_domains(domain_list)).select(*EXPORT_COLUMNS, "crawl")
        changes = changes_by_crawl(matched, stored_export(spark, out, batch_id))
        changes.write.parquet(new_attempt(f"{out}/changes/{_BATCH}{batch_id}"))
    snapshot = f"{out}/snapshots/{_BATCH}{batch_id}"
    if (batch_id + 1) % snapshot_every == 0 and not completed_attempts(spark, snapshot):
        stored_export(spark, out, batch_id + 1).write.parquet(new_attempt(snapshot))


def follow_index(
    spark: SparkSession,
    index_root: str,
    domain_list: DataFrame,
    out: str,
    checkpoint: str,
    subset: str = DEFAULT_SUBSET,
    snapshot_every: int = 6,
) -> StreamingQuery:
    """Publish what the crawls that arrived since the last run change, then stop.

    Files that reach a crawl after it was published give further rows of that crawl; a reader who applies the
    log in the order of its batches still holds the right export.
    """
    stream = spark.readStream.schema(INDEX_SCHEMA).parquet(index_root).where(F.col("subset") == subset)
    writer = stream.writeStream.foreachBatch(lambda batch, n: publish_batch(batch, n, domain_list, out, snapshot_every))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_changes(spark: SparkSession, out: str, after: int = -1) -> DataFrame:
    """batch_id, crawl, content_digest, change and cdx_record of the published changes after batch ``after``."""
    parts = _finished(spark, f"{out}/changes", after)
    if not parts:
        return spark.createDataFrame([], "batch_id long, crawl string, content_digest string, change string, cdx_record string")
    batch = F.regexp_extract("_metadata.file_path", rf"/{_BATCH}([0-9]+)/attempt=[^/]*/[^/]*\z", 1).cast("long")
    log = spark.read.parquet(*parts.values()).where(F.col("change").isNotNull())
    line = _line(F.col("best"), F.col("content_digest"))
    return log.select(batch.alias("batch_id"), "crawl", "content_digest", "change", line.alias("cdx_record"))


def followed_export(spark: SparkSession, out: str) -> DataFrame:
    """content_digest and cdx_record of the whole export, from the newest snapshot and the changes after it."""
    stored = stored_export(spark, out)
    if stored is None:
        return spark.createDataFrame([], "content_digest string, cdx_record string")
    return stored.select("content_digest", _line(F.col("best"), F.col("content_digest")).alias("cdx_record"))


# Reference SQL (DuckDB): the export after each crawl, compared with the one before.
EXPORT_CHANGES_SQL = f"""
WITH found AS ({qualifying_captures_sql("true")}),
touched AS (SELECT DISTINCT crawl AS after_crawl, content_digest AS d FROM found),
best AS (
  SELECT * FROM touched JOIN found ON content_digest = d AND crawl <= after_crawl
  QUALIFY row_number() OVER (PARTITION BY after_crawl, d ORDER BY fetch_time DESC NULLS LAST, url ASC NULLS LAST,
    warc_filename ASC NULLS LAST, warc_record_offset ASC NULLS LAST{tail_order_sql(tail_for(EXPORT_COLUMNS))}) = 1
), lines AS (SELECT after_crawl, d, {CDX_RECORD_SQL} AS cdx_record FROM best),
compared AS (SELECT *, lag(cdx_record) OVER (PARTITION BY d ORDER BY after_crawl) AS old FROM lines)
SELECT after_crawl AS crawl, d AS content_digest, CASE WHEN old IS NULL THEN 'new' ELSE 'replaced' END AS change, cdx_record
FROM compared WHERE old IS DISTINCT FROM cdx_record
"""
