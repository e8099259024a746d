"""The content of every exported page, from another capture of it where the exported one fails.

Records are fetched in rounds.  The first takes each digest's own place; every later one takes the
next places, newest first, of the digests that are still without content.  Rounds grow,
so that content with thousands of places needs few of them, and most of it is found
after one or two reads.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdxforge.functions.digests import sha1_base32_digest
from cdxforge.operators.matching import DEFAULT_BROADCAST_LIMIT_BYTES
from cdxforge.operators.ranges import has_usable_locator, place_columns, plan_range_fetch
from cdxforge.sources.warc import fetch_warc_ranges
from cdxforge.sources.workspace import fresh_dir

LOCATOR = ("warc_filename", "warc_record_offset", "warc_record_length")
PLACE = ["digest", "filename", "offset", "length"]
ROUND_GROWTH = 8
FETCHED_SCHEMA = "digest string, outcome string, payload binary"

# Bytes that a broadcast digest takes: 37 characters and the overhead of a row.
_DIGEST_BYTES = 128


def _fetch_good(places: DataFrame, archive_root: str, outcome: str) -> DataFrame:
    """One row per digest that a place gives content for whose checksum is the digest."""
    fetched = fetch_warc_ranges(places.select(*PLACE), archive_root).where(F.col("error").isNull())
    good = fetched.where(sha1_base32_digest(F.col("payload")) == F.col("digest"))
    return good.dropDuplicates(["digest"]).select("digest", F.lit(outcome).alias("outcome"), "payload")


def other_places(index: DataFrame, digests: DataFrame, tried: DataFrame) -> DataFrame:
    """Every place of the ``digests`` in the whole index but the ``tried`` ones, with its newest ``fetch_time``."""
    small = digests.count() * _DIGEST_BYTES <= DEFAULT_BROADCAST_LIMIT_BYTES
    wanted = digests.select(F.col("digest").alias("content_digest"))
    captures = index.join(F.broadcast(wanted) if small else wanted.hint("merge"), "content_digest", "left_semi")
    places = captures.where(has_usable_locator()).select(*place_columns(), "fetch_time")
    return places.groupBy(*PLACE).agg(F.max("fetch_time").alias("fetch_time")).join(tried.select(*PLACE), PLACE, "left_anti")


def fetch_with_fallback(kept: DataFrame, index: DataFrame, archive_root: str, out: str) -> DataFrame:
    """Fetch the content of every capture in ``kept`` (one per digest), from any capture in ``index`` if need be.

    One row per digest: ``outcome`` is ok (its own place is good), recovered (another one is) or lost,
    and ``payload`` the content.  Writes ``<out>/fetched/round=<n>`` and, for a later try, the digests in ``<out>/lost``.
    """
    spark = kept.sparkSession
    path = fresh_dir(spark, "kept-places")
    kept.select("content_digest", "url", *LOCATOR).write.parquet(path)
    stored = spark.read.parquet(path)
    digests, own = stored.select(F.col("content_digest").alias("digest")), plan_range_fetch(stored)

    def fetched() -> DataFrame:
        return spark.read.schema(FETCHED_SCHEMA).parquet(f"{out}/fetched/*")

    def missing() -> DataFrame:
        return digests.join(fetched().select("digest"), "digest", "left_anti")

    _fetch_good(own, archive_root, "ok").write.mode("errorifexists").parquet(f"{out}/fetched/round=0")
    places_path = fresh_dir(spark, "other-places")
    other_places(index, missing(), own).write.parquet(places_path)
    places = spark.read.parquet(places_path)
    most = places.groupBy("digest").count().agg(F.max("count")).first()[0] or 0
    newest = Window.partitionBy("digest").orderBy(F.desc_nulls_last("fetch_time"), "filename", "offset", "length")
    done, width, number = 0, 1, 1
    while done < most:
        ranked = places.join(missing(), "digest", "left_semi").withColumn("_rank", F.row_number().over(newest))
        tries = ranked.where(F.col("_rank") <= done + width).where(F.col("_rank") > done)
        _fetch_good(tries, archive_root, "recovered").write.parquet(f"{out}/fetched/round={number}")
        done, width, number = done + width, width * ROUND_GROWTH, number + 1
    missing().write.mode("errorifexists").parquet(f"{out}/lost")
    lost = spark.read.parquet(f"{out}/lost").select("digest", F.lit("lost").alias("outcome"), F.lit(None).cast("binary").alias("payload"))
    return fetched().unionByName(lost)
