"""Profiles of the capture index and its partition registry.

These read the whole index (or one partition) once and reduce it with
partially aggregated group-bys; none of them joins the index with itself.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdxforge.functions.cdx import utc_date
from cdxforge.operators.filters import DEFAULT_CRAWL, DEFAULT_SUBSET
from cdxforge.schemas import INDEX_COLUMNS, INDEX_DATA_COLUMNS


class PartitionNotRegisteredError(RuntimeError):
    """Raised when no registered partition matches a crawl and subset."""


def verify_partition(registry: DataFrame, crawl: str = DEFAULT_CRAWL, subset: str = DEFAULT_SUBSET) -> DataFrame:
    """Registered partitions matching crawl and subset, from metadata alone; raise on none."""
    counted = registry.where((F.col("crawl") == F.lit(crawl)) & (F.col("subset") == F.lit(subset))).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    if counted.first()["cnt"] == 0:
        raise PartitionNotRegisteredError(f"no registered partition crawl={crawl}/subset={subset}")
    return counted


VERIFY_PARTITION_SQL = """
SELECT count(*) AS cnt FROM crawl_partitions WHERE crawl = 'CC-MAIN-2025-30' AND subset = 'warc'
"""


def partition_inventory(registry: DataFrame, index: DataFrame) -> DataFrame:
    """Registered partitions against partitions holding captures (full outer join of two small aggregates)."""
    reg = registry.where(F.col("crawl").isNotNull() & F.col("subset").isNotNull()).groupBy("crawl", "subset").agg(
        F.count(F.lit(1)).alias("n_registrations")
    )
    cap = index.where(F.col("crawl").isNotNull() & F.col("subset").isNotNull()).groupBy("crawl", "subset").agg(
        F.count(F.lit(1)).alias("n_captures")
    )
    both = reg.join(cap, ["crawl", "subset"], "full_outer")
    return both.select(
        "crawl",
        "subset",
        F.coalesce("n_registrations", F.lit(0)).cast("long").alias("n_registrations"),
        F.coalesce("n_captures", F.lit(0)).cast("long").alias("n_captures"),
    )


PARTITION_INVENTORY_SQL = """
WITH r AS (SELECT crawl, subset, count(*) AS n FROM crawl_partitions WHERE crawl IS NOT NULL AND subset IS NOT NULL GROUP BY 1, 2),
c AS (SELECT crawl, subset, count(*) AS n FROM capture_index WHERE crawl IS NOT NULL AND subset IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(r.crawl, c.crawl) AS crawl, coalesce(r.subset, c.subset) AS subset,
       coalesce(r.n, 0) AS n_registrations, coalesce(c.n, 0) AS n_captures
FROM r FULL OUTER JOIN c ON r.crawl = c.crawl AND r.subset = c.subset
"""


def index_null_profile(index: DataFrame) -> DataFrame:
    """Rows and NULLs per (crawl, subset) and data column, in one pass then unpivoted."""
    agg = index.groupBy("crawl", "subset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in INDEX_DATA_COLUMNS],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"null__{c}").alias("n_null")) for c in INDEX_DATA_COLUMNS]
    )
    return agg.select("crawl", "subset", "n_rows", F.explode(pairs).alias("p")).select(
        "crawl", "subset", "p.column_name", "n_rows", "p.n_null"
    )


INDEX_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT crawl, subset, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null "
    f"FROM capture_index GROUP BY crawl, subset"
    for c in INDEX_DATA_COLUMNS
)


def duplicate_index_rows(index: DataFrame) -> DataFrame:
    """Exact repeated rows per (crawl, subset); NULL equals NULL.

    Rows are compared by partition, time and a SHA-256 of their other values, each
    written with its length so that different rows never read the same.  Repeats
    are combined before the shuffle, which carries no whole row.
    """
    keys = ["crawl", "subset", "fetch_time"]
    values = [F.col(c).cast("string") for c in INDEX_COLUMNS if c not in keys]
    marked = [F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    per_row = index.groupBy(*keys, F.sha2(F.concat(*marked), 256).alias("row")).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("crawl", "subset")
        .agg(F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))
    )


DUPLICATE_INDEX_ROWS_SQL = f"""
WITH d AS (SELECT {', '.join(INDEX_COLUMNS)}, count(*) AS n FROM capture_index GROUP BY ALL)
SELECT crawl, subset, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(n) - count(*) AS BIGINT) AS n_extra
FROM d GROUP BY crawl, subset
"""


def status_by_domain(index: DataFrame) -> DataFrame:
    """Captures per registered domain, crawl, subset and HTTP status (NULL is a value)."""
    return index.groupBy(
        F.col("url_host_registered_domain").alias("domain"), "crawl", "subset", "fetch_status"
    ).agg(F.count(F.lit(1)).alias("n"))


STATUS_BY_DOMAIN_SQL = """
SELECT url_host_registered_domain AS domain, crawl, subset, fetch_status, count(*) AS n
FROM capture_index GROUP BY 1, 2, 3, 4
"""


def mime_mismatch(partition: DataFrame) -> DataFrame:
    """Declared against detected media type counts in one partition."""
    return partition.groupBy(
        F.col("content_mime_type").alias("declared"), F.col("content_mime_detected").alias("detected")
    ).agg(F.count(F.lit(1)).alias("n"))


MIME_MISMATCH_SQL = """
SELECT content_mime_type AS declared, content_mime_detected AS detected, count(*) AS n
FROM capture_index WHERE crawl = 'CC-MAIN-2025-30' AND subset = 'warc' GROUP BY 1, 2
"""


def captures_per_day(index: DataFrame) -> DataFrame:
    """Captures and distinct URLs per crawl and UTC fetch date."""
    day = utc_date(F.col("fetch_time"), index.schema["fetch_time"].dataType)
    return index.groupBy("crawl", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_captures"), F.count_distinct("url").alias("n_urls")
    )


CAPTURES_PER_DAY_SQL = """
SELECT crawl, CAST(timezone('UTC', fetch_time) AS DATE) AS day, count(*) AS n_captures, count(DISTINCT url) AS n_urls
FROM capture_index GROUP BY 1, 2
"""


def late_captures(index: DataFrame) -> DataFrame:
    """Per crawl: start of the main fetch window and captures fetched before it.

    The window starts on the earliest UTC date holding at least 1 % of the
    crawl's rows.  The index is scanned once into one row per (crawl, day);
    everything after works on that table of a few hundred rows per crawl,
    with windows partitioned by crawl.
    """
    day = utc_date(F.col("fetch_time"), index.schema["fetch_time"].dataType)
    per_day = index.groupBy("crawl", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    by_crawl = Window.partitionBy("crawl")
    marked = per_day.withColumn("n_crawl", F.sum("n").over(by_crawl)).withColumn(
        "window_start",
        F.min(F.when(F.col("day").isNotNull() & (F.col("n") * 100 >= F.col("n_crawl")), F.col("day"))).over(by_crawl),
    )
    return marked.groupBy("crawl").agg(
        F.first("window_start").alias("window_start"),
        F.coalesce(F.sum(F.when(F.col("day") < F.col("window_start"), F.col("n"))), F.lit(0)).cast("long").alias("n_late"),
        F.coalesce(F.sum(F.when(F.col("day").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null_time"),
    )


LATE_CAPTURES_SQL = """
WITH d AS (SELECT crawl, CAST(timezone('UTC', fetch_time) AS DATE) AS day, count(*) AS n FROM capture_index GROUP BY 1, 2),
t AS (SELECT crawl, sum(n) AS n_crawl, sum(n) FILTER (WHERE day IS NULL) AS n_null FROM d GROUP BY 1),
s AS (SELECT d.crawl, min(day) AS window_start FROM d JOIN t USING (crawl)
      WHERE day IS NOT NULL AND n * 100 >= n_crawl GROUP BY 1)
SELECT t.crawl, s.window_start,
       CAST(coalesce((SELECT sum(n) FROM d WHERE d.crawl = t.crawl AND d.day < s.window_start), 0) AS BIGINT) AS n_late,
       CAST(coalesce(t.n_null, 0) AS BIGINT) AS n_null_time
FROM t LEFT JOIN s USING (crawl)
"""


def boilerplate_digests(index: DataFrame, min_domains: int = 50) -> DataFrame:
    """Digests found under at least ``min_domains`` registered domains."""
    return (
        index.where(F.col("content_digest").isNotNull())
        .groupBy("content_digest")
        .agg(
            F.count_distinct("url_host_registered_domain").alias("n_domains"),
            F.count(F.lit(1)).alias("n_captures"),
            F.count_distinct("crawl").alias("n_crawls"),
        )
        .where(F.col("n_domains") >= min_domains)
    )


BOILERPLATE_DIGESTS_SQL = """
SELECT content_digest, count(DISTINCT url_host_registered_domain) AS n_domains, count(*) AS n_captures,
       count(DISTINCT crawl) AS n_crawls
FROM capture_index WHERE content_digest IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT url_host_registered_domain) >= 50
"""


def url_content_changes(index: DataFrame, subset: str = DEFAULT_SUBSET) -> DataFrame:
    """URLs seen with two or more digests across all crawls (status 200)."""
    return (
        index.where(
            (F.col("subset") == F.lit(subset))
            & (F.col("fetch_status") == 200)
            & F.col("url").isNotNull()
            & F.col("content_digest").isNotNull()
        )
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("n_captures"),
            F.count_distinct("content_digest").alias("n_digests"),
            F.min("fetch_time").alias("first_seen"),
            F.max("fetch_time").alias("last_seen"),
        )
        .where(F.col("n_digests") >= 2)
    )


URL_CONTENT_CHANGES_SQL = """
SELECT url, count(*) AS n_captures, count(DISTINCT content_digest) AS n_digests,
       min(fetch_time) AS first_seen, max(fetch_time) AS last_seen
FROM capture_index
WHERE subset = 'warc' AND fetch_status = 200 AND url IS NOT NULL AND content_digest IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT content_digest) >= 2
"""
