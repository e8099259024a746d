"""The export run over a large list in fixed-size batches of domains.

Distinct normalized entries are ranked in binary order and batch ``i`` holds
ranks ``[i*B, (i+1)*B)``.  Each batch's export is the export over its own
entries alone, so one digest can appear once per batch and the union can
hold more lines than a single export.

Work is done in two restartable steps under one output folder:

1. ``_staged/``: the eligible captures of all listed domains, each tagged
   with its entry's batch and written partitioned by batch (one scan of the
   index for all batches).
2. ``batch=<i>/``: per batch, the newest capture per digest read from its
   staged partition and written as gzip JSON lines.  A batch with a finished
   attempt is not redone after a restart.

Each write goes to its own ``attempt=<id>`` subfolder and counts once it
has a ``_SUCCESS`` marker; nothing is overwritten or deleted.

Ranks are computed without a global sort in one task: entries are range
partitioned and checkpointed, each range is counted, and a rank is the
range's offset (a running sum over a handful of range counts) plus the
row's position inside its range.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdxforge.operators.dedup import latest_per_digest
from cdxforge.operators.filters import DEFAULT_CRAWL, DEFAULT_SUBSET, eligible_captures
from cdxforge.operators.matching import DEFAULT_BROADCAST_LIMIT_BYTES, normalize_domains
from cdxforge.plans.export import EXPORT_COLUMNS, require_list, to_cdx_records
from cdxforge.sources.cdx_files import DEFAULT_MAX_RECORDS_PER_FILE, write_cdx_lines
from cdxforge.sources.index import require_partition_rows
from cdxforge.sources.workspace import completed_attempts, list_dirs, new_attempt, shared_dir

DEFAULT_BATCH_SIZE = 100_000


def rank_entries(domain_list: DataFrame) -> DataFrame:
    """Distinct normalized entries with their 0-based rank in binary order."""
    shared_dir(domain_list.sparkSession)
    distinct = normalize_domains(domain_list).select("domain_norm").distinct()
    ranged = (
        distinct.repartitionByRange("domain_norm")
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    within = Window.partitionBy("_range").orderBy("domain_norm")
    return ranged.join(F.broadcast(offsets), "_range").select(
        "domain_norm",
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.row_number().over(within) - 1).cast("long").alias("rank"),
    )


def _batch_of_path() -> F.Column:
    return F.regexp_extract(F.col("_metadata.file_path"), r"/batch=([0-9]+)/", 1).cast("int")


def _require_same_input(spark: SparkSession, domain_list: DataFrame, path: str, settings: tuple) -> None:
    """Store what the folder's batches are made from, or raise if it was something else."""
    entries = normalize_domains(domain_list).select("domain_norm").distinct()
    digest = entries.agg(F.count("*"), F.bit_xor(F.xxhash64("domain_norm")), F.sum(F.crc32("domain_norm"))).first()
    given = ":".join(map(str, (*settings, *digest)))
    done = completed_attempts(spark, path)
    if not done:
        spark.createDataFrame([(given,)], "input string").write.parquet(new_attempt(path))
    elif spark.read.parquet(done[0]).first()["input"] != given:
        raise ValueError(f"{path} belongs to a batched export of another list, batch size, crawl or subset")


def run_batched_cdx_export(
    spark: SparkSession,
    index: DataFrame,
    domain_list: DataFrame,
    out: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    crawl: str = DEFAULT_CRAWL,
    subset: str = DEFAULT_SUBSET,
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
) -> DataFrame:
    """Run (or resume) a batched export into ``out``; return (batch, cdx_record).

    Every write goes to a new ``attempt=<id>`` folder and only attempts with a
    ``_SUCCESS`` marker count, so a resumed run neither redoes finished work
    nor deletes anything an earlier run left behind.  A folder that holds the
    batches of another list, batch size, crawl or subset raises ``ValueError``.
    """
    out = out.rstrip("/")
    size = require_list(domain_list)
    require_partition_rows(index, crawl, subset)
    _require_same_input(spark, domain_list, f"{out}/_input", (crawl, subset, batch_size))
    staged_root = f"{out}/_staged"
    staged_done = completed_attempts(spark, staged_root)
    if staged_done:
        staged = staged_done[0]
    else:
        staged = new_attempt(staged_root)
        ranked = rank_entries(domain_list).withColumn("batch", F.floor(F.col("rank") / F.lit(batch_size)).cast("int"))
        keys = ranked.select(F.col("domain_norm").alias("_listed_domain"), "batch")
        if size.bytes_upper_bound <= DEFAULT_BROADCAST_LIMIT_BYTES:
            keys = F.broadcast(keys)
        tagged = eligible_captures(index, crawl, subset).select(*EXPORT_COLUMNS).join(
            keys, F.col("url_host_registered_domain") == F.col("_listed_domain"), "inner"
        ).drop("_listed_domain")
        # A batch is dealt over up to 32 tasks, each of which writes one file for it.
        dealt = tagged.repartition("batch", F.pmod(F.xxhash64("content_digest"), F.lit(32)))
        dealt.write.partitionBy("batch").parquet(staged)
    # Batches with staged captures; a batch without any yields no lines.
    batch_ids = sorted(int(n.split("=", 1)[1]) for n in list_dirs(spark, staged) if n.startswith("batch="))
    narrowed = index.select(*EXPORT_COLUMNS).schema.fields
    staged_schema = T.StructType(narrowed + [T.StructField("batch", T.IntegerType(), True)])
    staged_df = spark.read.schema(staged_schema).parquet(staged)
    finished = []
    for i in batch_ids:
        batch_dir = f"{out}/batch={i}"
        done = completed_attempts(spark, batch_dir)
        if not done:
            captures = staged_df.where(F.col("batch") == F.lit(i)).drop("batch")
            target = new_attempt(batch_dir)
            write_cdx_lines(to_cdx_records(latest_per_digest(captures)), target, False, max_records_per_file)
            done = [target]
        finished.append(done[0])
    if not finished:
        return spark.createDataFrame([], "batch int, cdx_record string")
    lines = spark.read.option("lineSep", "\n").text(finished)
    return lines.select(_batch_of_path().alias("batch"), F.col("value").alias("cdx_record"))
