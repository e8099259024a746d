"""Reports on what an export keeps and how it got there.

Pages per domain and their spread, hosts, freshness, languages and character
sets start from the export's kept captures (typed, one per digest); the
funnel, shared digests and pages lost to deduplication start from the
qualifying captures; drift compares a past export with a new one.  All are
aggregations, partially combined before their shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdxforge.functions.cdx import serialize_cdx_fields
from cdxforge.functions.domains import is_kept_entry, normalize_domain
from cdxforge.operators.dedup import DIGEST_TIE_BREAK, rank_struct
from cdxforge.operators.filters import DEFAULT_CRAWL, DEFAULT_SUBSET, eligible_captures
from cdxforge.operators.matching import DEFAULT_BROADCAST_LIMIT_BYTES, match_domains, measure_list, normalize_domains
from cdxforge.operators.ranges import (
    coalesce_ranges_sql,
    fetch_read_plan_sql,
    has_usable_locator,
    plan_range_fetch_sql,
    warc_file_demand_sql,
)
from cdxforge.plans.export import EXPORT_COLUMNS, KEPT_CAPTURES_SQL, LISTED_ENTRIES_SQL, qualifying_captures_sql
from cdxforge.sources.cdx_files import decode_written_lines
from cdxforge.sources.workspace import shared_dir


def pages_per_domain(kept: DataFrame) -> DataFrame:
    """Exported pages per registered domain."""
    return kept.groupBy(F.col("url_host_registered_domain").alias("domain")).agg(
        F.count(F.lit(1)).alias("n_pages")
    )


PAGES_PER_DOMAIN_SQL = f"""
SELECT url_host_registered_domain AS domain, count(*) AS n_pages
FROM ({KEPT_CAPTURES_SQL}) GROUP BY 1
"""

QUANTILES = (0.5, 0.9, 0.99)


def pages_per_domain_stats(per_domain: DataFrame) -> DataFrame:
    """Exact discrete p50, p90, p99 and max of ``n_pages``.

    ``percentile_disc`` gives the smallest value with at least a fraction q
    of domains at or below it; its buffer is a map of distinct page counts,
    which stays small however many domains there are.
    """
    return per_domain.agg(
        *[
            F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY n_pages)").cast("long").alias(f"p{round(q * 100)}")
            for q in QUANTILES
        ],
        F.max("n_pages").cast("long").alias("max"),
    )


PAGES_PER_DOMAIN_STATS_SQL = f"""
WITH ppd AS ({PAGES_PER_DOMAIN_SQL}),
h AS (SELECT n_pages, count(*) AS c FROM ppd GROUP BY 1),
cum AS (SELECT n_pages, sum(c) OVER (ORDER BY n_pages) AS le, sum(c) OVER () AS n FROM h)
SELECT CAST(min(n_pages) FILTER (WHERE le * 100 >= 50 * n) AS BIGINT) AS p50,
       CAST(min(n_pages) FILTER (WHERE le * 100 >= 90 * n) AS BIGINT) AS p90,
       CAST(min(n_pages) FILTER (WHERE le * 100 >= 99 * n) AS BIGINT) AS p99,
       CAST(max(n_pages) AS BIGINT) AS max
FROM cum
"""


def approx_pages_per_domain_quantiles(per_domain: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90, p99 from a mergeable quantile sketch, exact max.

    ``percentile_approx`` keeps a bounded summary per partition; its rank
    error is at most N / ``accuracy``.
    """
    q = F.percentile_approx("n_pages", list(QUANTILES), accuracy)
    return per_domain.agg(q.alias("q"), F.max("n_pages").alias("max")).select(
        *[F.col("q")[i].cast("long").alias(f"p{round(v * 100)}") for i, v in enumerate(QUANTILES)],
        F.col("max").cast("long"),
    )


def _power_of_two(k: Column) -> Column:
    return F.pow(F.lit(2.0), k).cast("long")


def pages_per_domain_histogram(per_domain: DataFrame) -> DataFrame:
    """Domains bucketed by page count in powers of two."""
    n = F.col("n_pages")
    bucket = F.floor(F.log2(n.cast("double"))).cast("int")
    # Guard against rounding of log2 near powers of two: move the bucket so
    # that 2**k <= n_pages < 2**(k+1) holds exactly.
    k = F.when(_power_of_two(bucket) > n, bucket - 1).when(_power_of_two(bucket + 1) <= n, bucket + 1).otherwise(bucket)
    return (
        per_domain.where(F.col("n_pages") >= 1)
        .groupBy(k.alias("k"))
        .agg(F.count(F.lit(1)).alias("n_domains"), F.sum("n_pages").cast("long").alias("total_pages"))
        .select(
            _power_of_two(F.col("k")).alias("bucket_low"),
            (_power_of_two(F.col("k") + 1) - 1).alias("bucket_high"),
            "n_domains",
            "total_pages",
        )
    )


PAGES_PER_DOMAIN_HISTOGRAM_SQL = f"""
WITH ppd AS ({PAGES_PER_DOMAIN_SQL}),
b AS (SELECT CAST(floor(log2(n_pages)) AS INT) AS k, n_pages FROM ppd WHERE n_pages >= 1)
SELECT CAST(pow(2, k) AS BIGINT) AS bucket_low, CAST(pow(2, k + 1) - 1 AS BIGINT) AS bucket_high,
       count(*) AS n_domains, CAST(sum(n_pages) AS BIGINT) AS total_pages
FROM b GROUP BY k
"""


def top_domains_by_pages(per_domain: DataFrame, k: int = 20) -> DataFrame:
    """The k domains with most exported pages, ties by domain, with their share.

    The per-domain counts (one row per domain) are checkpointed first, so
    the export behind them runs once for both the total and the top k.  The
    top k is planned as ``TakeOrderedAndProject``: each task keeps its own k
    best rows, so only k rows per task reach the final merge.
    """
    shared_dir(per_domain.sparkSession)
    counts = per_domain.checkpoint(eager=True)
    total = counts.agg(F.sum("n_pages")).scalar()
    top = counts.orderBy(F.col("n_pages").desc(), F.col("domain").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n_pages").desc(), F.col("domain").asc())).cast("int").alias("rank"),
        "domain",
        F.col("n_pages").cast("long").alias("n_pages"),
        (F.col("n_pages") / total).cast("double").alias("share"),
    )


TOP_DOMAINS_BY_PAGES_SQL = f"""
WITH ppd AS ({PAGES_PER_DOMAIN_SQL})
SELECT CAST(rank AS INT) AS rank, domain, n_pages, share FROM (
  SELECT row_number() OVER (ORDER BY n_pages DESC, domain ASC) AS rank, domain, n_pages,
         n_pages / (SELECT sum(n_pages) FROM ppd) AS share
  FROM ppd) WHERE rank <= 20
ORDER BY rank
"""


def host_breakdown(kept: DataFrame) -> DataFrame:
    """Exported pages per (registered domain, host name)."""
    return kept.groupBy(
        F.col("url_host_registered_domain").alias("domain"), F.col("url_host_name").alias("host")
    ).agg(F.count(F.lit(1)).alias("n_pages"))


HOST_BREAKDOWN_SQL = f"""
SELECT url_host_registered_domain AS domain, url_host_name AS host, count(*) AS n_pages
FROM ({KEPT_CAPTURES_SQL}) GROUP BY 1, 2
"""


def domain_freshness(kept: DataFrame) -> DataFrame:
    """Per domain: pages, oldest and newest capture time."""
    return kept.groupBy(F.col("url_host_registered_domain").alias("domain")).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.min("fetch_time").alias("oldest"),
        F.max("fetch_time").alias("newest"),
    )


DOMAIN_FRESHNESS_SQL = f"""
SELECT url_host_registered_domain AS domain, count(*) AS n_pages,
       min(fetch_time) AS oldest, max(fetch_time) AS newest
FROM ({KEPT_CAPTURES_SQL}) GROUP BY 1
"""


_CODE_SPACE = " \t\r\n\x0b\x0c"


def language_breakdown(kept: DataFrame) -> DataFrame:
    """Pages per language code, and pages listing it first.

    Codes are split on ',' and trimmed; captures with no code count under a
    NULL language.
    """
    pieces = F.transform(
        F.split(F.coalesce(F.col("content_languages"), F.lit("")), ","), lambda x: F.btrim(x, F.lit(_CODE_SPACE))
    )
    # array_distinct keeps first occurrences in order, so position 1 stays
    # the primary language and a code listed twice counts once.
    codes = F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))
    with_codes = kept.select(F.col("content_digest"), codes.alias("codes"))
    exploded = with_codes.select(
        F.explode_outer(
            F.when(F.size("codes") > 0, F.arrays_zip(F.col("codes"), F.sequence(F.lit(1), F.size("codes"))))
        ).alias("z")
    )
    return exploded.groupBy(F.col("z.codes").alias("language")).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.coalesce(F.col("z")["1"] == 1, F.lit(True))).alias("n_primary"),
    )


LANGUAGE_BREAKDOWN_SQL = f"""
WITH s AS (
  SELECT content_digest,
         list_filter(list_transform(string_split(coalesce(content_languages, ''), ','),
                     lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12))), lambda x: x <> '') AS codes
  FROM ({KEPT_CAPTURES_SQL})),
e AS (SELECT content_digest, unnest(codes) AS language, generate_subscripts(codes, 1) AS pos FROM s WHERE len(codes) > 0
      UNION ALL SELECT content_digest, NULL, 1 FROM s WHERE len(codes) = 0)
SELECT language, count(DISTINCT content_digest) AS n_pages,
       count(DISTINCT content_digest) FILTER (WHERE pos = 1) AS n_primary
FROM e GROUP BY 1
"""


def charset_breakdown(kept: DataFrame) -> DataFrame:
    """Pages per declared character set, ASCII case ignored; NULL is its own row."""
    lowered = F.translate(F.col("content_charset"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return kept.groupBy(lowered.alias("charset")).agg(F.count(F.lit(1)).alias("n_pages"))


CHARSET_BREAKDOWN_SQL = f"""
SELECT lower(content_charset) AS charset, count(*) AS n_pages
FROM ({KEPT_CAPTURES_SQL}) GROUP BY 1
"""


def _stage_rows(counts: DataFrame, stages: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("n")) for s in stages])
    return counts.select(F.explode(pairs).alias("r")).select("r.stage", "r.n")


def eligible_funnel(
    index: DataFrame, domain_list: DataFrame, crawl: str = DEFAULT_CRAWL, subset: str = DEFAULT_SUBSET
) -> DataFrame:
    """How many captures and list entries survive each stage of the export.

    The list is reduced in one pass.  When its distinct entries fit a
    broadcast, the index is read once: a left join against them marks listed
    captures and every index stage, including the distinct exported digests,
    comes from one aggregation.  Longer lists count matched captures with
    the export's own semi join instead.
    """
    in_part = (F.col("crawl") == F.lit(crawl)) & (F.col("subset") == F.lit(subset))
    status_ok = in_part & F.coalesce(F.col("fetch_status") == 200, F.lit(False))
    html = status_ok & F.coalesce(F.col("content_mime_detected") == "text/html", F.lit(False))
    complete = html & F.col("content_digest").isNotNull() & F.col("url").isNotNull()
    index_stages = [
        F.count(F.lit(1)).alias("index_rows"),
        F.count_if(in_part).alias("in_partition"),
        F.count_if(status_ok).alias("status_ok"),
        F.count_if(html).alias("html"),
        F.count_if(complete).alias("complete"),
    ]
    listed = normalize_domains(domain_list)
    list_counts = domain_list.agg(
        F.count(F.lit(1)).alias("list_rows"),
        F.count_if(is_kept_entry(F.col("domain"))).alias("list_normalized"),
        F.count_distinct(F.when(is_kept_entry(F.col("domain")), normalize_domain(F.col("domain")))).alias(
            "list_distinct"
        ),
    )
    size = measure_list(listed)
    if size.bytes_upper_bound <= DEFAULT_BROADCAST_LIMIT_BYTES:
        keys = F.broadcast(listed.select(F.col("domain_norm").alias("_listed")).distinct())
        flagged = index.join(keys, F.col("url_host_registered_domain") == F.col("_listed"), "left")
        matched = complete & F.col("_listed").isNotNull()
        index_counts = flagged.agg(
            *index_stages,
            F.count_if(matched).alias("matched"),
            F.count_distinct(F.when(matched, F.col("content_digest"))).alias("exported"),
        )
        parts = [_stage_rows(index_counts, ["index_rows", "in_partition", "status_ok", "html", "complete", "matched", "exported"])]
    else:
        index_counts = index.agg(*index_stages)
        hits = match_domains(eligible_captures(index, crawl, subset), listed, size=size)
        match_counts = hits.agg(F.count(F.lit(1)).alias("matched"), F.count_distinct("content_digest").alias("exported"))
        parts = [
            _stage_rows(index_counts, ["index_rows", "in_partition", "status_ok", "html", "complete"]),
            _stage_rows(match_counts, ["matched", "exported"]),
        ]
    parts.append(_stage_rows(list_counts, ["list_rows", "list_normalized", "list_distinct"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ELIGIBLE_FUNNEL_SQL = f"""
WITH l AS ({LISTED_ENTRIES_SQL}), q AS ({qualifying_captures_sql()})
SELECT 'index_rows' AS stage, count(*) AS n FROM capture_index
UNION ALL SELECT 'in_partition', count(*) FROM capture_index WHERE crawl = 'CC-MAIN-2025-30' AND subset = 'warc'
UNION ALL SELECT 'status_ok', count(*) FROM capture_index WHERE crawl = 'CC-MAIN-2025-30' AND subset = 'warc' AND fetch_status = 200
UNION ALL SELECT 'html', count(*) FROM capture_index WHERE crawl = 'CC-MAIN-2025-30' AND subset = 'warc' AND fetch_status = 200 AND content_mime_detected = 'text/html'
UNION ALL SELECT 'complete', count(*) FROM capture_index WHERE crawl = 'CC-MAIN-2025-30' AND subset = 'warc' AND fetch_status = 200 AND content_mime_detected = 'text/html' AND content_digest IS NOT NULL AND url IS NOT NULL
UNION ALL SELECT 'list_rows', count(*) FROM domain_list
UNION ALL SELECT 'list_normalized', count(*) FROM l
UNION ALL SELECT 'list_distinct', count(DISTINCT domain_norm) FROM l
UNION ALL SELECT 'matched', count(*) FROM q
UNION ALL SELECT 'exported', count(DISTINCT content_digest) FROM q
"""


def qualifying_matched(
    index: DataFrame, domain_list: DataFrame, crawl: str = DEFAULT_CRAWL, subset: str = DEFAULT_SUBSET
) -> DataFrame:
    """Eligible captures of listed domains, repeats kept (before deduplication), with the export's columns."""
    return match_domains(eligible_captures(index, crawl, subset), normalize_domains(domain_list)).select(*EXPORT_COLUMNS)


def digest_domain_pairs(qualifying: DataFrame) -> DataFrame:
    """Per (digest, registered domain): captures and the pair's best capture.

    One aggregation over the qualifying captures; the best capture is the
    ``min`` of the export's rank struct, so later steps never revisit the
    captures themselves.
    """
    best = rank_struct(qualifying, DIGEST_TIE_BREAK, {"domain": F.col("url_host_registered_domain")})
    return qualifying.groupBy("content_digest", F.col("url_host_registered_domain").alias("domain")).agg(
        F.count(F.lit(1)).alias("n"), F.min(best).alias("best")
    )


def digest_winners(pairs: DataFrame) -> DataFrame:
    """Per digest: domains, captures and the domain of the export's winning capture."""
    return pairs.groupBy("content_digest").agg(
        F.count("domain").alias("n_domains"),
        F.sum("n").cast("long").alias("n_captures"),
        F.min("best")["domain"].alias("winner_domain"),
    )


def pages_won(pairs: DataFrame) -> DataFrame:
    """Per domain, how many digests of ``pairs`` (content_digest, best) the export credits to it."""
    winners = pairs.groupBy("content_digest").agg(F.min("best")["domain"].alias("domain"))
    return winners.groupBy("domain").agg(F.count(F.lit(1)).alias("n_pages"))


def digests_shared_across_domains(qualifying: DataFrame) -> DataFrame:
    """Digests whose qualifying captures span two or more registered domains.

    Also names the domain the export credits (the registered domain of the
    digest's winning capture).  One scan: captures are reduced to (digest,
    domain) pairs, then to one row per digest.
    """
    return digest_winners(digest_domain_pairs(qualifying)).where(F.col("n_domains") >= 2).select(
        "content_digest", "n_domains", "n_captures", "winner_domain"
    )


DIGESTS_SHARED_ACROSS_DOMAINS_SQL = f"""
WITH q AS ({qualifying_captures_sql()}), k AS ({KEPT_CAPTURES_SQL})
SELECT q.content_digest, count(DISTINCT q.url_host_registered_domain) AS n_domains, count(*) AS n_captures,
       any_value(k.url_host_registered_domain) AS winner_domain
FROM q JOIN k ON q.content_digest = k.content_digest
GROUP BY q.content_digest HAVING count(DISTINCT q.url_host_registered_domain) >= 2
"""


def pages_lost_to_dedup(qualifying: DataFrame) -> DataFrame:
    """Per domain: qualifying captures, their digests, kept pages and digests lost to others.

    One scan: captures become (digest, domain) pairs carrying their best
    capture, which are checkpointed.  One aggregation of the pairs finds each
    digest's winner, another one the totals per domain, so content shared by
    very many domains is combined before its shuffle.
    """
    shared_dir(qualifying.sparkSession)
    pairs = digest_domain_pairs(qualifying).checkpoint()
    totals = pairs.groupBy("domain").agg(F.sum("n").cast("long").alias("n_qualifying"), F.count(F.lit(1)).alias("n_digests"))
    n_kept = F.coalesce("n_pages", F.lit(0))
    return totals.join(pages_won(pairs), "domain", "left").select(
        "domain", "n_qualifying", "n_digests", n_kept.alias("n_kept"), (F.col("n_digests") - n_kept).alias("n_lost")
    )


PAGES_LOST_TO_DEDUP_SQL = f"""
WITH q AS ({qualifying_captures_sql()}), k AS ({KEPT_CAPTURES_SQL}),
d AS (SELECT url_host_registered_domain AS domain, content_digest, count(*) AS n FROM q GROUP BY 1, 2)
SELECT d.domain, CAST(sum(n) AS BIGINT) AS n_qualifying, count(*) AS n_digests,
       count(*) FILTER (WHERE k.url_host_registered_domain = d.domain) AS n_kept,
       count(*) FILTER (WHERE k.url_host_registered_domain IS DISTINCT FROM d.domain) AS n_lost
FROM d JOIN k ON d.content_digest = k.content_digest
GROUP BY d.domain
"""


def export_drift(past_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Per digest: is it only in a past export, only in the new one, the same, or changed.

    Past lines are decoded, JSON nulls included, and re-serialized the way the export writes
    them, so formatting differences (spacing, escapes) do not count as
    changes.  Past lines join the new records on the digest (full outer);
    a digest written several times in the past is compared line by line.
    """
    decoded = decode_written_lines(past_lines)
    past = serialize_cdx_fields(decoded).select(
        F.get_json_object("cdx_record", "$.digest").alias("digest"), F.col("cdx_record").alias("past_line")
    )
    new = records.select(F.get_json_object("cdx_record", "$.digest").alias("digest"), F.col("cdx_record").alias("new_line"))
    joined = past.join(new, "digest", "full_outer")
    per_digest = joined.groupBy("digest").agg(
        F.count("past_line").alias("n_past_lines"),
        F.count_if(F.col("past_line") == F.col("new_line")).alias("_same"),
        F.max(F.col("new_line").isNotNull().cast("int")).alias("_has_new"),
    )
    status = (
        F.when(F.col("n_past_lines") == 0, F.lit("only_new"))
        .when(F.col("_has_new") == 0, F.lit("only_past"))
        .when(F.col("_same") == F.col("n_past_lines"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return per_digest.select("digest", status.alias("status"), "n_past_lines")


def segment_demand(kept: DataFrame) -> DataFrame:
    """Per crawl segment: exported records with a usable locator, their bytes and archive files."""
    return (
        kept.where(has_usable_locator())
        .groupBy(F.col("warc_segment").alias("segment"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.sum("warc_record_length").cast("long").alias("total_bytes"),
            F.count_distinct("warc_filename").alias("n_files"),
        )
    )


SEGMENT_DEMAND_SQL = f"""
SELECT warc_segment AS segment, count(*) AS n_records, CAST(sum(warc_record_length) AS BIGINT) AS total_bytes,
       count(DISTINCT warc_filename) AS n_files
FROM ({KEPT_CAPTURES_SQL})
WHERE warc_filename IS NOT NULL AND warc_record_offset IS NOT NULL AND warc_record_length IS NOT NULL
  AND warc_record_offset >= 0 AND warc_record_length > 0
GROUP BY 1
"""


# Reference SQL (DuckDB) of the range plans built on the export's kept captures.
PLAN_RANGE_FETCH_SQL = plan_range_fetch_sql(KEPT_CAPTURES_SQL)
WARC_FILE_DEMAND_SQL = warc_file_demand_sql(KEPT_CAPTURES_SQL)
COALESCE_RANGES_SQL = coalesce_ranges_sql(KEPT_CAPTURES_SQL)
FETCH_READ_PLAN_SQL = fetch_read_plan_sql(KEPT_CAPTURES_SQL)
