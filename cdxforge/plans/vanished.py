"""Pages that earlier crawls hold and the newest one has lost, with the place of their last good copy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdxforge.functions.cdx import CDX_RECORD_SQL, cdx_record_column
from cdxforge.operators.dedup import capture_order, keep_first, tail_for, tail_order_sql
from cdxforge.operators.filters import (
    DEFAULT_CRAWL,
    DEFAULT_MIMES,
    DEFAULT_STATUSES,
    DEFAULT_SUBSET,
    filter_complete_captures,
    filter_detected_mime,
    filter_fetch_status,
)
from cdxforge.operators.matching import match_domains, normalize_domains
from cdxforge.plans.export import EXPORT_COLUMNS, qualifying_captures_sql
from cdxforge.sources.cdx_files import write_cdx_lines

# Captures of one URL may differ in their digest, which the index has before the media types.
_TIE_BREAK = ("warc_filename", "warc_record_offset", "url_surtkey", "fetch_status", "content_digest")


def vanished_pages(index: DataFrame, domain_list: DataFrame, crawl: str = DEFAULT_CRAWL, subset: str = DEFAULT_SUBSET) -> DataFrame:
    """url, fate and cdx_record of every listed page that crawls before ``crawl`` hold and ``crawl`` does not.

    A page is alive if any subset of the crawl saw it with a status of 200 to 299 or with 304.
    Otherwise its fate is 'unseen', 'moved' (300 to 399), 'gone' (404 or 410) or 'failed', the first that applies.
    Both sides are reduced to one row per URL in each task before they are shuffled.
    """
    before = index.where((F.col("crawl") < F.lit(crawl)) & (F.col("subset") == F.lit(subset)))
    good = filter_complete_captures(filter_detected_mime(filter_fetch_status(before, DEFAULT_STATUSES), DEFAULT_MIMES))
    matched = match_domains(good, normalize_domains(domain_list)).select(*EXPORT_COLUMNS)
    last = keep_first(matched, ["url"], capture_order(_TIE_BREAK, matched.columns))
    status = F.col("fetch_status")
    fate = (
        F.when(status.between(200, 299) | (status == 304), 0)
        .when(status.between(300, 399), 1)
        .when(status.isin(404, 410), 2)
        .otherwise(3)
    )
    now = index.where((F.col("crawl") == F.lit(crawl)) & F.col("url").isNotNull()).groupBy("url").agg(F.min(fate).alias("_fate"))
    lost = last.join(now, "url", "left").where(F.coalesce(F.col("_fate") > 0, F.lit(True)))
    names = F.array(*[F.lit(n) for n in ("moved", "gone", "failed")])
    return lost.select(
        "url", F.coalesce(F.get(names, F.col("_fate") - 1), F.lit("unseen")).alias("fate"), cdx_record_column(lost).alias("cdx_record")
    )


def run_vanished_export(
    index: DataFrame, domain_list: DataFrame, out: str, crawl: str = DEFAULT_CRAWL, subset: str = DEFAULT_SUBSET
) -> DataFrame:
    """Write the pages as a table to ``<out>/pages`` and their lines as gzip text to ``<out>/lines``; return the table."""
    vanished_pages(index, domain_list, crawl, subset).write.parquet(f"{out}/pages")
    pages = index.sparkSession.read.parquet(f"{out}/pages")
    write_cdx_lines(pages, f"{out}/lines")
    return pages


# Reference SQL (DuckDB).
VANISHED_PAGES_SQL = f"""
WITH old AS (
  SELECT * FROM ({qualifying_captures_sql("crawl < 'CC-MAIN-2025-30'")})
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_time DESC NULLS LAST,
    warc_filename ASC NULLS LAST, warc_record_offset ASC NULLS LAST,
    url_surtkey ASC NULLS LAST, fetch_status ASC NULLS LAST, content_digest ASC NULLS LAST{tail_order_sql(tail_for(EXPORT_COLUMNS))}) = 1
), now AS (
  SELECT url, bool_or(coalesce(fetch_status = 304 OR fetch_status BETWEEN 200 AND 299, false)) AS alive,
    bool_or(coalesce(fetch_status BETWEEN 300 AND 399, false)) AS moved,
    bool_or(coalesce(fetch_status IN (404, 410), false)) AS gone
  FROM capture_index WHERE crawl = 'CC-MAIN-2025-30' GROUP BY url
)
SELECT old.url, CASE WHEN alive IS NULL THEN 'unseen' WHEN moved THEN 'moved' WHEN gone THEN 'gone' ELSE 'failed' END AS fate,
  {CDX_RECORD_SQL.replace(' url,', ' old.url,')} AS cdx_record
FROM old LEFT JOIN now ON old.url = now.url WHERE NOT coalesce(alive, false)
"""
