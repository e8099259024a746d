"""Views across crawls and alternative deduplications of the qualifying captures.

Coverage, crawl-to-crawl diffs and recrawl changes all reduce captures of the
listed domains to small per-(domain, url) or per-(domain, digest) aggregates
before combining crawls, so crawls are compared with equi-joins on those
aggregates, never by pairing captures.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdxforge.sources.workspace import list_dirs, path_exists

from cdxforge.operators import dedup
from cdxforge.operators.dedup import URL_TIE_BREAK, capture_order, keep_first, latest_per_digest, tail_order_sql
from cdxforge.operators.filters import DEFAULT_SUBSET, eligible_in_crawls, filter_crawls
from cdxforge.operators.matching import match_domains, normalize_domains
from cdxforge.plans.export import EXPORT_COLUMNS, LISTED_ENTRIES_SQL, qualifying_captures_sql

ALL_CRAWLS = ("CC-MAIN-2024-51", "CC-MAIN-2025-26", "CC-MAIN-2025-30")
OLDER_CRAWL = "CC-MAIN-2025-26"
NEWER_CRAWL = "CC-MAIN-2025-30"


def crawl_coverage(
    index: DataFrame, domain_list: DataFrame, crawls: Sequence[str] = ALL_CRAWLS, subset: str = DEFAULT_SUBSET
) -> DataFrame:
    """Per distinct listed domain and crawl: captures, distinct URLs, URLs in every crawl.

    One aggregation per (domain, url) counts each crawl's captures side by side,
    so the index is read once.  The (short) crawl list then becomes one row each
    per distinct entry; gaps come out as zeros.
    """
    crawls = list(dict.fromkeys(crawls))
    listed = normalize_domains(domain_list).select(F.col("domain_norm").alias("domain")).distinct()
    matched = match_domains(filter_crawls(index, crawls, subset), listed.withColumnRenamed("domain", "domain_norm"))
    per_url = matched.groupBy(F.col("url_host_registered_domain").alias("domain"), "url").agg(
        *[F.count_if(F.col("crawl") == c).alias(f"n{i}") for i, c in enumerate(crawls)]
    )
    seen = [F.col("url").isNotNull() & (F.col(f"n{i}") > 0) for i in range(len(crawls))]
    per_domain = per_url.groupBy("domain").agg(
        F.count_if(reduce(and_, seen)).alias("in_all"),
        *[F.sum(f"n{i}").alias(f"captures{i}") for i in range(len(crawls))],
        *[F.count_if(s).alias(f"urls{i}") for i, s in enumerate(seen)],
    )

    def count(name: str, alias: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(alias)

    rows = [
        F.struct(F.lit(c).alias("crawl"), count(f"captures{i}", "n_captures"), count(f"urls{i}", "n_urls"))
        for i, c in enumerate(crawls)
    ]
    counted = listed.join(per_domain, "domain", "left")
    return counted.select("domain", F.inline(F.array(*rows)), count("in_all", "n_urls_in_all"))


CRAWL_COVERAGE_SQL = f"""
WITH l AS (SELECT DISTINCT domain_norm AS domain FROM ({LISTED_ENTRIES_SQL})),
g AS (SELECT domain, crawl FROM l CROSS JOIN (VALUES ('CC-MAIN-2024-51'), ('CC-MAIN-2025-26'), ('CC-MAIN-2025-30')) v(crawl)),
c AS (SELECT url_host_registered_domain AS domain, crawl, url FROM capture_index
      WHERE subset = 'warc' AND crawl IN ('CC-MAIN-2024-51', 'CC-MAIN-2025-26', 'CC-MAIN-2025-30')),
pc AS (SELECT domain, crawl, count(*) AS n_captures, count(DISTINCT url) AS n_urls FROM c GROUP BY 1, 2),
ia AS (SELECT domain, count(*) AS n FROM (SELECT domain, url FROM c WHERE url IS NOT NULL
       GROUP BY 1, 2 HAVING count(DISTINCT crawl) = 3) GROUP BY 1)
SELECT g.domain, g.crawl, coalesce(pc.n_captures, 0) AS n_captures, coalesce(pc.n_urls, 0) AS n_urls,
       coalesce(ia.n, 0) AS n_urls_in_all
FROM g LEFT JOIN pc ON g.domain = pc.domain AND g.crawl = pc.crawl LEFT JOIN ia ON g.domain = ia.domain
"""


def export_diff_by_crawl(
    index: DataFrame, domain_list: DataFrame, older: str = OLDER_CRAWL, newer: str = NEWER_CRAWL,
    subset: str = DEFAULT_SUBSET,
) -> DataFrame:
    """Per listed domain: digests only in the older crawl, only in the newer, in both."""
    listed = normalize_domains(domain_list)
    both_crawls = eligible_in_crawls(index, [older, newer], subset)
    matched = match_domains(both_crawls, listed)
    flags = matched.groupBy(F.col("url_host_registered_domain").alias("domain"), "content_digest").agg(
        F.max((F.col("crawl") == F.lit(older)).cast("int")).alias("in_a"),
        F.max((F.col("crawl") == F.lit(newer)).cast("int")).alias("in_b"),
    )
    return flags.groupBy("domain").agg(
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 0)).alias("n_only_a"),
        F.count_if((F.col("in_a") == 0) & (F.col("in_b") == 1)).alias("n_only_b"),
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 1)).alias("n_both"),
    )


EXPORT_DIFF_BY_CRAWL_SQL = f"""
WITH q AS ({qualifying_captures_sql("crawl IN ('CC-MAIN-2025-26', 'CC-MAIN-2025-30')")}),
f AS (SELECT url_host_registered_domain AS domain, content_digest,
             max(CASE WHEN crawl = 'CC-MAIN-2025-26' THEN 1 ELSE 0 END) AS in_a,
             max(CASE WHEN crawl = 'CC-MAIN-2025-30' THEN 1 ELSE 0 END) AS in_b
      FROM q GROUP BY 1, 2)
SELECT domain, count(*) FILTER (WHERE in_a = 1 AND in_b = 0) AS n_only_a,
       count(*) FILTER (WHERE in_a = 0 AND in_b = 1) AS n_only_b,
       count(*) FILTER (WHERE in_a = 1 AND in_b = 1) AS n_both
FROM f GROUP BY 1
"""


def recrawl_changed_pages(
    index: DataFrame, domain_list: DataFrame, older: str = OLDER_CRAWL, newer: str = NEWER_CRAWL,
    subset: str = DEFAULT_SUBSET,
) -> DataFrame:
    """URLs qualifying in both crawls whose newest capture's digest differs.

    Newest per (crawl, url) is one top-1 window over both crawls; the two
    crawls' winners then meet in an equi-join on the URL.
    """
    listed = normalize_domains(domain_list)
    matched = match_domains(eligible_in_crawls(index, [older, newer], subset), listed).select(*EXPORT_COLUMNS)
    newest = keep_first(matched, ["crawl", "url"], capture_order(URL_TIE_BREAK, matched.columns)).select(
        "crawl", "url", "url_host_registered_domain", "content_digest"
    )
    a = newest.where(F.col("crawl") == F.lit(older)).select(
        "url", F.col("url_host_registered_domain").alias("domain"), F.col("content_digest").alias("digest_a")
    )
    b = newest.where(F.col("crawl") == F.lit(newer)).select("url", F.col("content_digest").alias("digest_b"))
    return a.join(b, "url", "inner").where(F.col("digest_a") != F.col("digest_b")).select(
        "url", "domain", "digest_a", "digest_b"
    )


def _newest_per_url_sql(crawl: str) -> str:
    return f"""
  SELECT url, url_host_registered_domain, content_digest FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetch_time DESC NULLS LAST,
           warc_filename ASC NULLS LAST, warc_record_offset ASC NULLS LAST,
           content_digest ASC NULLS LAST, warc_record_length ASC NULLS LAST{tail_order_sql()}) AS rn
    FROM ({qualifying_captures_sql(f"crawl = '{crawl}'")})) WHERE rn = 1
"""


RECRAWL_CHANGED_PAGES_SQL = f"""
WITH a AS ({_newest_per_url_sql(OLDER_CRAWL)}), b AS ({_newest_per_url_sql(NEWER_CRAWL)})
SELECT a.url, a.url_host_registered_domain AS domain, a.content_digest AS digest_a, b.content_digest AS digest_b
FROM a JOIN b ON a.url = b.url WHERE a.content_digest <> b.content_digest
"""


def latest_capture_per_url(qualifying: DataFrame) -> DataFrame:
    """Newest qualifying capture of each URL (ties by archive file, offset, digest and length)."""
    return keep_first(qualifying, ["url"], capture_order(URL_TIE_BREAK, qualifying.columns)).select(
        "url", "content_digest", "fetch_time", "warc_filename", "warc_record_offset", "warc_record_length"
    )


LATEST_CAPTURE_PER_URL_SQL = f"""
SELECT url, content_digest, fetch_time, warc_filename, warc_record_offset, warc_record_length FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetch_time DESC NULLS LAST,
         warc_filename ASC NULLS LAST, warc_record_offset ASC NULLS LAST,
         content_digest ASC NULLS LAST, warc_record_length ASC NULLS LAST{tail_order_sql()}) AS rn
  FROM ({qualifying_captures_sql()})) WHERE rn = 1
"""


def latest_per_digest_within_domain(qualifying: DataFrame) -> DataFrame:
    """Newest capture per (registered domain, digest)."""
    return dedup.latest_per_digest_within_domain(qualifying).select(
        F.col("url_host_registered_domain").alias("domain"),
        "content_digest",
        "url",
        "fetch_time",
        "warc_filename",
        "warc_record_offset",
        "warc_record_length",
    )


LATEST_PER_DIGEST_WITHIN_DOMAIN_SQL = f"""
SELECT url_host_registered_domain AS domain, content_digest, url, fetch_time, warc_filename,
       warc_record_offset, warc_record_length FROM (
  SELECT *, row_number() OVER (PARTITION BY url_host_registered_domain, content_digest
         ORDER BY fetch_time DESC NULLS LAST, url ASC NULLS LAST, warc_filename ASC NULLS LAST,
                  warc_record_offset ASC NULLS LAST{tail_order_sql()}) AS rn
  FROM ({qualifying_captures_sql()})) WHERE rn = 1
"""

MERGED_COLUMNS = (
    "content_digest",
    "url",
    "fetch_time",
    "warc_filename",
    "warc_record_offset",
    "warc_record_length",
    "crawl",
)


def newest_per_digest_table(qualifying: DataFrame) -> DataFrame:
    """The winner per digest, narrowed to the stored table's columns."""
    return latest_per_digest(qualifying).select(*MERGED_COLUMNS)


def merge_latest_per_digest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: digests new in ``incoming`` are added, better-ranked captures replace.

    Both sides already hold one row per digest; their union is reduced with
    the same top-1 order, so merging the same input twice changes nothing.
    """
    return latest_per_digest(stored.select(*MERGED_COLUMNS).unionByName(incoming.select(*MERGED_COLUMNS)))


def write_newest_per_digest(table: DataFrame, path: str) -> str:
    """Store a newest-per-digest table as its first version, ``<path>/version=0``.

    Fails if the table already exists.  Later merges add versions; nothing
    is ever deleted.
    """
    first = f"{path.rstrip('/')}/version=0"
    table.write.mode("errorifexists").parquet(first)
    return first


def _versions(spark: SparkSession, path: str) -> list[int]:
    names = list_dirs(spark, path.rstrip("/"))
    done = [n for n in names if n.startswith("version=") and path_exists(spark, f"{path.rstrip('/')}/{n}/_SUCCESS")]
    return sorted(int(n.split("=", 1)[1]) for n in done)


def read_newest_per_digest(spark: SparkSession, path: str) -> DataFrame:
    """The current (newest complete) version of a stored newest-per-digest table."""
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no stored table under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/version={versions[-1]}")


def merge_into_stored(spark: SparkSession, path: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` winners into the table stored at ``path``.

    The merge reads the current version and writes the next one beside it
    (``version=<n+1>``), so the table's location stays the same, a failed
    merge leaves the current version intact, and no lineage links the new
    files to the ones being read.  When no incoming row is new or newer, nothing
    is written and the current version is returned.
    """
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no stored table under {path}")
    current = spark.read.parquet(f"{path.rstrip('/')}/version={versions[-1]}")
    met = current.join(incoming.select("content_digest"), "content_digest", "left_semi").select(current.columns)
    if merge_latest_per_digest(met, incoming).subtract(met).isEmpty():
        return current
    target = f"{path.rstrip('/')}/version={versions[-1] + 1}"
    merge_latest_per_digest(current, incoming).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _winners_sql(crawl: str) -> str:
    return f"""
  SELECT {', '.join(MERGED_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY content_digest ORDER BY fetch_time DESC NULLS LAST,
           url ASC NULLS LAST, warc_filename ASC NULLS LAST, warc_record_offset ASC NULLS LAST{tail_order_sql()}) AS rn
    FROM ({qualifying_captures_sql(f"crawl = '{crawl}'")})) WHERE rn = 1
"""


def merged_newest_sql() -> str:
    """DuckDB: stored winners of the older crawl upserted with the newer crawl's winners."""
    return f"""
SELECT {', '.join(MERGED_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY content_digest ORDER BY fetch_time DESC NULLS LAST,
         url ASC NULLS LAST, warc_filename ASC NULLS LAST, warc_record_offset ASC NULLS LAST,
         warc_record_length ASC NULLS LAST, crawl ASC NULLS LAST) AS rn
  FROM ({_winners_sql(OLDER_CRAWL)} UNION ALL {_winners_sql(NEWER_CRAWL)})) WHERE rn = 1
"""


MERGE_LATEST_PER_DIGEST_SQL = merged_newest_sql()
