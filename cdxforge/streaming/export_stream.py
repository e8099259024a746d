"""A continuously updated CDX export.

Index files of the chosen partition arrive in a folder; the domain list is
static.  Each micro-batch filters and matches the new captures (stream-static
semi join) and folds them into a per-digest state holding the best capture
so far under the export's order, via a streaming ``min`` over a rank key:

    (fetch_time IS NULL, -fetch_time, url IS NULL, url,
     warc_filename IS NULL, warc_filename, offset IS NULL, offset, ..., cdx_record)

Ascending comparison of that struct is exactly "newest first, NULL last, then
url, file, offset ascending with NULL last" (continued by the batch export's
deterministic tail of further columns), so a late capture that ranks higher
still wins.  There is no watermark: a digest can be improved at any
time, and the state holds one row per digest (use the RocksDB state store
for large exports).

Output is an upsert table kept as a change log: every micro-batch writes the
digests it changed under ``<out>/batch_id=<n>/attempt=<id>/``; a batch
replayed after a failure finds its finished attempt and writes nothing, and
an unfinished attempt is ignored.  The current export is the newest entry
per digest.  Progress and state live in the checkpoint folder,
so a restarted query resumes without losing or duplicating digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdxforge.functions.cdx import cdx_record_column
from cdxforge.operators.dedup import DIGEST_TIE_BREAK, keep_first, rank_struct
from cdxforge.operators.filters import DEFAULT_CRAWL, DEFAULT_SUBSET, eligible_captures
from cdxforge.operators.matching import match_domains, normalize_domains
from cdxforge.schemas import INDEX_DATA_SCHEMA, INDEX_SCHEMA
from cdxforge.sources.workspace import completed_attempts, list_dirs, new_attempt


def rank_key(captures: DataFrame) -> Column:
    """Struct whose ascending order is the export's capture order, carrying the record."""
    return rank_struct(captures, DIGEST_TIE_BREAK, {"cdx_record": cdx_record_column(captures)})


def best_per_digest(captures: DataFrame) -> DataFrame:
    """Running best capture per digest as (content_digest, best) aggregation."""
    return captures.groupBy("content_digest").agg(F.min(rank_key(captures)).alias("best"))


def _upsert_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{out_dir}/batch_id={batch_id}"
        if completed_attempts(spark, folder):
            return
        batch.select("content_digest", F.col("best.cdx_record").alias("cdx_record")).write.parquet(
            new_attempt(folder)
        )

    return write


def start_cdx_export_stream(
    spark: SparkSession,
    index_dir: str,
    domain_list: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    crawl: str = DEFAULT_CRAWL,
    subset: str = DEFAULT_SUBSET,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    partition_folder: bool = False,
) -> StreamingQuery:
    """Start the streaming export over Parquet index files arriving in ``index_dir``.

    With ``partition_folder``, ``index_dir`` is the crawl/subset folder of the
    partitioned index: its files hold only the data columns, and crawl and
    subset are the known partition values.
    """
    reader = spark.readStream.schema(INDEX_DATA_SCHEMA if partition_folder else INDEX_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(index_dir)
    if partition_folder:
        stream = stream.withColumn("crawl", F.lit(crawl)).withColumn("subset", F.lit(subset))
    captures = eligible_captures(stream, crawl, subset)
    matched = match_domains(captures, normalize_domains(domain_list))
    writer = (
        best_per_digest(matched)
        .writeStream.outputMode("update")
        .foreachBatch(_upsert_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current line per digest: its newest change-log entry.

    Reads one finished attempt per micro-batch (a replayed batch writes the
    same rows again, so any finished attempt will do).
    """
    paths = []
    for name in list_dirs(spark, out_dir):
        if name.startswith("batch_id="):
            done = completed_attempts(spark, f"{out_dir}/{name}")
            if done:
                paths.append(done[0])
    if not paths:
        return spark.createDataFrame([], "content_digest string, cdx_record string")
    log = spark.read.schema("content_digest string, cdx_record string").parquet(*paths).withColumn(
        "batch_id", F.regexp_extract(F.col("_metadata.file_path"), r"/batch_id=([0-9]+)/", 1).cast("long")
    )
    return keep_first(log, ["content_digest"], [F.col("batch_id").desc()]).select("content_digest", "cdx_record")


def compact_export(spark: SparkSession, out_dir: str, snapshot_dir: str) -> str:
    """Write the current export as a plain table (one row per digest) to a new folder."""
    current_export(spark, out_dir).write.mode("errorifexists").parquet(snapshot_dir)
    return snapshot_dir
