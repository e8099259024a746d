"""How many URLs of a domain any and all of several crawls hold, estimated from small stored summaries.

Each crawl is read once, when it is added.  It leaves one theta sketch of its URLs per domain, exact up to
``2 ** SKETCH_BITS`` URLs and of a fixed size beyond.  Unions and intersections of stored sketches
then answer for any choice of crawls without reading a capture again.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdxforge.operators.filters import DEFAULT_SUBSET, filter_crawl_subset
from cdxforge.sources.workspace import completed_attempts, new_attempt

# 8,192 hashes a sketch at most: a relative standard error of about 1.1 %.
SKETCH_BITS = 13

_SUMMARY_SCHEMA = "domain string, urls binary"


class MissingSummaryError(RuntimeError):
    """Raised when a chosen crawl was never summarized."""


def url_summaries(captures: DataFrame) -> DataFrame:
    """One sketch of the distinct URLs per registered domain; NULL URLs add nothing, an empty URL counts as one."""
    hashed = F.when(F.col("url").isNotNull(), F.xxhash64("url"))
    named = captures.where(F.col("url_host_registered_domain").isNotNull())
    return named.groupBy(F.col("url_host_registered_domain").alias("domain")).agg(
        F.theta_sketch_agg(hashed, SKETCH_BITS).alias("urls")
    )


def _folder(store: str, crawl: str, subset: str) -> str:
    return f"{store.rstrip('/')}/crawl={crawl}/subset={subset}"


def add_crawl(index: DataFrame, store: str, crawl: str, subset: str = DEFAULT_SUBSET) -> None:
    """Store the summaries of one crawl, reading only its captures.

    A crawl that is stored already is left alone; a write that did not finish is ignored and done anew.
    """
    folder = _folder(store, crawl, subset)
    if not completed_attempts(index.sparkSession, folder):
        url_summaries(filter_crawl_subset(index, crawl, subset)).write.parquet(new_attempt(folder))


def estimate_crawl_overlap(spark: SparkSession, store: str, crawls: Sequence[str], subset: str = DEFAULT_SUBSET) -> DataFrame:
    """Per domain of the chosen stored crawls: estimated URLs in any of them, and in every one.

    A domain that one of the crawls lacks has no URL in every crawl, so ``est_all`` is exactly 0 there.
    """
    crawls = list(dict.fromkeys(crawls))
    paths = []
    for crawl in crawls:
        finished = completed_attempts(spark, _folder(store, crawl, subset))
        if not finished:
            raise MissingSummaryError(f"no summary of crawl={crawl}/subset={subset} in {store}")
        paths.append(finished[0])
    combined = spark.read.schema(_SUMMARY_SCHEMA).parquet(*paths).groupBy("domain").agg(
        F.theta_union_agg("urls", SKETCH_BITS).alias("any"),
        F.theta_intersection_agg("urls").alias("all"),
        F.count(F.lit(1)).alias("n"),
    )
    in_all = F.when(F.col("n") == len(crawls), F.theta_sketch_estimate("all")).otherwise(0)
    return combined.select(
        "domain", F.theta_sketch_estimate("any").cast("double").alias("est_any"), in_all.cast("double").alias("est_all")
    )


# Exact counts (DuckDB), which the estimates are compared with.
EXACT_CRAWL_OVERLAP_SQL = """
WITH per_url AS (
  SELECT url_host_registered_domain AS domain, url, count(DISTINCT crawl) AS n FROM capture_index
  WHERE subset = 'warc' AND crawl IN ('CC-MAIN-2024-51', 'CC-MAIN-2025-26', 'CC-MAIN-2025-30')
    AND url_host_registered_domain IS NOT NULL
  GROUP BY ALL)
SELECT domain, count(url) AS n_any, count(url) FILTER (n = 3) AS n_all FROM per_url GROUP BY domain
"""
