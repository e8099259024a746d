"""The content history of pages: which version was seen from when to when.

A page may have any number of captures, so its history is cut into days.  Runs of equal content
are found within each day.  One row per page and day then tells whether its first run goes on
with the last one of the day before, and how many versions came earlier.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdxforge.operators.filters import DEFAULT_MIMES, DEFAULT_STATUSES, DEFAULT_SUBSET, filter_complete_captures, filter_detected_mime, filter_fetch_status
from cdxforge.operators.matching import match_domains, normalize_domains
from cdxforge.plans.export import qualifying_captures_sql

_DAY_MICROS = 86_400_000_000


def page_version_history(
    index: DataFrame,
    domain_list: DataFrame,
    subset: str = DEFAULT_SUBSET,
    statuses: Sequence[int] = DEFAULT_STATUSES,
    mimes: Sequence[str] = DEFAULT_MIMES,
) -> DataFrame:
    """Per URL of a listed domain, its versions over all crawls, numbered from 1 for the oldest.

    A version is a longest run of captures, by time and then digest, with one digest; content that
    returns is a new version.  Captures that repeat count once, those without a time not at all.
    """
    pages = filter_complete_captures(filter_detected_mime(filter_fetch_status(index.where(F.col("subset") == subset), statuses), mimes))
    listed = match_domains(pages.where("fetch_time is not null"), normalize_domains(domain_list))
    day = F.floor(F.unix_micros("fetch_time") / F.lit(_DAY_MICROS)).alias("day")
    seen = listed.select("url", day, "fetch_time", "content_digest").repartition("url", "day").distinct()

    in_day = Window.partitionBy("url", "day").orderBy("fetch_time", "content_digest")
    starts = F.coalesce(F.lag("content_digest").over(in_day) != F.col("content_digest"), F.lit(True))
    numbered = seen.withColumn("starts", starts.cast("long")).withColumn("run", F.sum("starts").over(in_day))
    runs = numbered.groupBy("url", "day", "run").agg(
        F.first("content_digest").alias("content_digest"),
        F.min("fetch_time").alias("first_seen"),
        F.max("fetch_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_fetches"),
    )
    days = runs.groupBy("url", "day").agg(
        F.min_by("content_digest", "run").alias("first"), F.max_by("content_digest", "run").alias("last"), F.max("run").alias("n")
    )
    in_order = Window.partitionBy("url").orderBy("day")
    joined = F.coalesce(F.lag("last").over(in_order) == F.col("first"), F.lit(False)).cast("long")
    before = F.coalesce(F.sum(F.col("n") - F.col("joined")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = days.withColumn("joined", joined).select("url", "day", (before - F.col("joined")).alias("offset"))
    return (
        runs.join(offsets, ["url", "day"])
        .groupBy("url", (F.col("run") + F.col("offset")).cast("int").alias("version"))
        .agg(
            F.first("content_digest").alias("content_digest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_fetches").alias("n_fetches"),
        )
    )


# Reference SQL (DuckDB): runs of equal digests per URL.
PAGE_VERSIONS_SQL = f"""
WITH p AS (SELECT DISTINCT url, fetch_time, content_digest FROM ({qualifying_captures_sql("true")}) WHERE fetch_time IS NOT NULL),
s AS (SELECT *, content_digest IS DISTINCT FROM lag(content_digest) OVER (PARTITION BY url ORDER BY fetch_time, content_digest) AS starts FROM p),
v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY url ORDER BY fetch_time, content_digest) AS version FROM s)
SELECT url, version::INT AS version, any_value(content_digest) AS content_digest, min(fetch_time) AS first_seen,
       max(fetch_time) AS last_seen, count(*) AS n_fetches
FROM v GROUP BY url, version
"""
