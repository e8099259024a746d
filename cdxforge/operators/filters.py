"""Capture filters of the export.

All of them are plain predicates on stored columns, so they reach the
Parquet reader as partition filters (crawl, subset) or pushed filters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CRAWL = "CC-MAIN-2025-30"
DEFAULT_SUBSET = "warc"
DEFAULT_STATUSES = (200,)
DEFAULT_MIMES = ("text/html",)


def filter_crawl_subset(index: DataFrame, crawl: str = DEFAULT_CRAWL, subset: str = DEFAULT_SUBSET) -> DataFrame:
    """Keep the captures of one crawl and subset (exact, case-sensitive)."""
    return index.where((F.col("crawl") == F.lit(crawl)) & (F.col("subset") == F.lit(subset)))


def filter_crawls(index: DataFrame, crawls: Sequence[str], subset: str = DEFAULT_SUBSET) -> DataFrame:
    """Keep the captures of several crawls of one subset."""
    return index.where(F.col("crawl").isin(list(crawls)) & (F.col("subset") == F.lit(subset)))


def filter_fetch_status(index: DataFrame, statuses: Sequence[int] = DEFAULT_STATUSES) -> DataFrame:
    """Keep captures whose HTTP status is in ``statuses``; NULL is dropped."""
    return index.where(F.col("fetch_status").isin([int(s) for s in statuses]))


def filter_detected_mime(index: DataFrame, mimes: Sequence[str] = DEFAULT_MIMES) -> DataFrame:
    """Keep captures whose detected media type equals one of ``mimes`` exactly."""
    return index.where(F.col("content_mime_detected").isin(list(mimes)))


def filter_complete_captures(index: DataFrame) -> DataFrame:
    """Keep captures with a content digest and a URL (empty strings pass)."""
    return index.where(F.col("content_digest").isNotNull() & F.col("url").isNotNull())


def eligible_captures(
    index: DataFrame,
    crawl: str = DEFAULT_CRAWL,
    subset: str = DEFAULT_SUBSET,
    statuses: Sequence[int] = DEFAULT_STATUSES,
    mimes: Sequence[str] = DEFAULT_MIMES,
) -> DataFrame:
    """Captures of one partition that pass the status, type and completeness filters."""
    return filter_complete_captures(
        filter_detected_mime(filter_fetch_status(filter_crawl_subset(index, crawl, subset), statuses), mimes)
    )


def eligible_in_crawls(
    index: DataFrame,
    crawls: Sequence[str],
    subset: str = DEFAULT_SUBSET,
    statuses: Sequence[int] = DEFAULT_STATUSES,
    mimes: Sequence[str] = DEFAULT_MIMES,
) -> DataFrame:
    """As ``eligible_captures`` for several crawls at once."""
    return filter_complete_captures(
        filter_detected_mime(filter_fetch_status(filter_crawls(index, crawls, subset), statuses), mimes)
    )


# Reference SQL (DuckDB) of each filter with its default parameters.
FILTER_CRAWL_SUBSET_SQL = "SELECT * FROM capture_index WHERE crawl = 'CC-MAIN-2025-30' AND subset = 'warc'"
FILTER_FETCH_STATUS_SQL = "SELECT * FROM capture_index WHERE fetch_status IN (200)"
FILTER_DETECTED_MIME_SQL = "SELECT * FROM capture_index WHERE content_mime_detected IN ('text/html')"
FILTER_COMPLETE_CAPTURES_SQL = "SELECT * FROM capture_index WHERE content_digest IS NOT NULL AND url IS NOT NULL"
