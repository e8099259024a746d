"""The CDX export: newest eligible capture of each distinct digest, as JSON lines.

Plan shape (small list)::

    Project to_json(...)                         serialization of winners only
    └ Filter rank = 1 ← Window ← WindowGroupLimit ← Sort
      └ Exchange hashpartitioning(content_digest)   the only shuffle of the index
        └ WindowGroupLimit ← Sort                   one row per digest per task
          └ BroadcastHashJoin LeftSemi
            ├ FileScan parquet  partition and pushed filters, 13 columns
            └ BroadcastExchange ← normalize ← list

Deduplication is global by digest and runs after the filters and the match:
identical content under different domains yields one line, and a newer
capture failing a filter never displaces an older one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdxforge.functions.cdx import cdx_record_column
from cdxforge.operators.dedup import latest_per_digest, tail_for, tail_order_sql
from cdxforge.operators.filters import (
    DEFAULT_CRAWL,
    DEFAULT_MIMES,
    DEFAULT_STATUSES,
    DEFAULT_SUBSET,
    eligible_captures,
    eligible_in_crawls,
)
from cdxforge.operators.matching import (
    ListSize,
    match_domains,
    measure_raw_list,
    normalize_domains,
    require_entries,
)
from cdxforge.sources.cdx_files import DEFAULT_MAX_RECORDS_PER_FILE, write_cdx_jsonl_gz, write_cdx_lines
from cdxforge.sources.domain_list import scan_domain_list
from cdxforge.sources.index import attach_crawl_partition, require_data_files, require_partition_rows


# Index columns the export needs: the record's sources, the join key and the
# partition columns.  Deduplicating a frame narrowed to these keeps the scan
# at these columns (the tie-break only uses columns present).
EXPORT_COLUMNS = (
    "url_surtkey",
    "url",
    "url_host_registered_domain",
    "fetch_time",
    "fetch_status",
    "content_digest",
    "content_mime_type",
    "content_mime_detected",
    "content_charset",
    "content_languages",
    "warc_filename",
    "warc_record_offset",
    "warc_record_length",
    "crawl",
    "subset",
)

# Reports on kept captures also need the host name and the segment.
KEPT_COLUMNS = EXPORT_COLUMNS + ("url_host_name", "warc_segment")


class EmptyListError(RuntimeError):
    """Raised when the submitted list has no rows at all."""


def count_domains(domain_list: DataFrame) -> DataFrame:
    """Raw list rows, NULL, blank and repeated entries included."""
    return domain_list.agg(F.count(F.lit(1)).alias("cnt"))


def require_list(domain_list: DataFrame) -> ListSize:
    """Both list guards from one pass: rows at all, and entries after normalization.

    Returns the normalized entries' measured size, which also decides
    whether the list is broadcast.
    """
    raw, size = measure_raw_list(domain_list)
    if raw == 0:
        raise EmptyListError("the domain list is empty")
    require_entries(size)
    return size


def kept_captures(
    index: DataFrame,
    domain_list: DataFrame,
    crawl: str = DEFAULT_CRAWL,
    subset: str = DEFAULT_SUBSET,
    statuses: Sequence[int] = DEFAULT_STATUSES,
    mimes: Sequence[str] = DEFAULT_MIMES,
    broadcast: bool | None = None,
) -> DataFrame:
    """The captures the export keeps, typed, with the export's columns plus host and segment.

    Lazy and guard-free, for reports that describe the export.
    """
    listed = normalize_domains(domain_list)
    matched = match_domains(eligible_captures(index, crawl, subset, statuses, mimes), listed, broadcast)
    return latest_per_digest(matched.select(*KEPT_COLUMNS))


def to_cdx_records(captures: DataFrame) -> DataFrame:
    """The ``cdx_record`` line of each capture."""
    return captures.select(cdx_record_column(captures).alias("cdx_record"))


def captures_to_export(
    index: DataFrame,
    domain_list: DataFrame,
    crawl: str = DEFAULT_CRAWL,
    subset: str = DEFAULT_SUBSET,
    statuses: Sequence[int] = DEFAULT_STATUSES,
    mimes: Sequence[str] = DEFAULT_MIMES,
    broadcast: bool | None = None,
) -> DataFrame:
    """Every capture that may be exported, behind the export's guards and before one is kept per digest."""
    size = require_list(domain_list)
    require_partition_rows(index, crawl, subset)
    eligible = eligible_captures(index, crawl, subset, statuses, mimes)
    matched = match_domains(eligible, normalize_domains(domain_list), broadcast, size=size if broadcast is None else None)
    return matched.select(*EXPORT_COLUMNS)


def cdx_export(
    index: DataFrame,
    domain_list: DataFrame,
    crawl: str = DEFAULT_CRAWL,
    subset: str = DEFAULT_SUBSET,
    statuses: Sequence[int] = DEFAULT_STATUSES,
    mimes: Sequence[str] = DEFAULT_MIMES,
    broadcast: bool | None = None,
) -> DataFrame:
    """Guarded export records (column ``cdx_record``), not yet written.

    Aborts when the list has no rows, when no entry survives normalization,
    or when the partition holds no data.  The list is measured once, and the
    same measurement decides whether it is broadcast.
    """
    return to_cdx_records(latest_per_digest(captures_to_export(index, domain_list, crawl, subset, statuses, mimes, broadcast)))


def run_cdx_export(
    index: DataFrame,
    domain_list: DataFrame,
    results: str,
    crawl: str = DEFAULT_CRAWL,
    subset: str = DEFAULT_SUBSET,
    overwrite: bool = False,
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
    broadcast: bool | None = None,
    statuses: Sequence[int] = DEFAULT_STATUSES,
    mimes: Sequence[str] = DEFAULT_MIMES,
) -> str:
    """Run the export and write it under ``<results>/<crawl>-cdx-json/``."""
    records = cdx_export(index, domain_list, crawl, subset, statuses, mimes, broadcast)
    return write_cdx_jsonl_gz(records, results, crawl, overwrite, max_records_per_file)


def multi_crawl_export(
    index: DataFrame,
    domain_list: DataFrame,
    crawls: Sequence[str],
    subset: str = DEFAULT_SUBSET,
    broadcast: bool | None = None,
) -> DataFrame:
    """Newest eligible capture per digest across several crawls at once.

    Aborts when any crawl has no data, or the list is empty.
    """
    size = require_list(domain_list)
    listed = normalize_domains(domain_list)
    for crawl in crawls:
        require_partition_rows(index, crawl, subset)
    matched = match_domains(
        eligible_in_crawls(index, crawls, subset), listed, broadcast, size=None if broadcast is not None else size
    )
    return to_cdx_records(latest_per_digest(matched.select(*EXPORT_COLUMNS)))


def run_multi_crawl_export(
    index: DataFrame,
    domain_list: DataFrame,
    crawls: Sequence[str],
    out: str,
    subset: str = DEFAULT_SUBSET,
    overwrite: bool = False,
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
) -> str:
    """Write a multi-crawl export under one output folder."""
    return write_cdx_lines(multi_crawl_export(index, domain_list, crawls, subset), out, overwrite, max_records_per_file)


def newest_per_digest_export_sql(
    crawl_predicate: str = "crawl = 'CC-MAIN-2025-30'", content_predicate: str = "content_mime_detected = 'text/html'"
) -> str:
    """Reference SQL (DuckDB) of the export over tables capture_index and domain_list.

    Written with an IN list and ``json_object``, independently of the
    DataFrame plan.
    """
    return rf"""
WITH listed AS (
  SELECT regexp_replace(lower(trim(domain, ' ' || chr(9) || chr(13) || chr(10))), '^www[.]', '') AS domain_norm
  FROM domain_list
  WHERE domain IS NOT NULL AND trim(domain, ' ' || chr(9) || chr(13) || chr(10)) <> ''
), eligible AS (
  SELECT * FROM capture_index
  WHERE {crawl_predicate} AND subset = 'warc' AND fetch_status = 200
    AND {content_predicate} AND content_digest IS NOT NULL AND url IS NOT NULL
    AND url_host_registered_domain IN (SELECT domain_norm FROM listed)
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY content_digest
    ORDER BY fetch_time DESC NULLS LAST, url ASC NULLS LAST,
             warc_filename ASC NULLS LAST, warc_record_offset ASC NULLS LAST{tail_order_sql(tail_for(EXPORT_COLUMNS))}) AS rn
  FROM eligible
)
SELECT json_object(
  'urlkey', url_surtkey,
  'timestamp', strftime(timezone('UTC', fetch_time), '%Y%m%d%H%M%S'),
  'url', url,
  'mime', coalesce(content_mime_type, ''),
  'mime-detected', coalesce(content_mime_detected, ''),
  'status', CAST(fetch_status AS VARCHAR),
  'digest', content_digest,
  'length', CAST(warc_record_length AS VARCHAR),
  'offset', CAST(warc_record_offset AS VARCHAR),
  'filename', warc_filename,
  'languages', coalesce(content_languages, ''),
  'encoding', coalesce(content_charset, ''))::VARCHAR AS cdx_record
FROM ranked WHERE rn = 1
"""


NEWEST_PER_DIGEST_EXPORT_SQL = newest_per_digest_export_sql()

MULTI_CRAWL_EXPORT_SQL = newest_per_digest_export_sql(
    "crawl IN ('CC-MAIN-2024-51', 'CC-MAIN-2025-26', 'CC-MAIN-2025-30')"
)

# The first five decoded records of the export, by urlkey then digest.
PREVIEW_RECORDS_SQL = f"""
SELECT {", ".join(f"json_extract_string(cdx_record, '$.\"{k}\"') AS {k.replace('-', '_')}" for k in ("urlkey", "timestamp", "url", "mime", "mime-detected", "status", "digest", "length", "offset", "filename", "languages", "encoding"))}
FROM ({NEWEST_PER_DIGEST_EXPORT_SQL})
ORDER BY urlkey, digest
LIMIT 5
"""


# DuckDB fragments shared by reference SQL of queries built on the export.
LIST_WHITESPACE_SQL = "' ' || chr(9) || chr(13) || chr(10)"

LISTED_ENTRIES_SQL = f"""
  SELECT domain, regexp_replace(lower(trim(domain, {LIST_WHITESPACE_SQL})), '^www[.]', '') AS domain_norm
  FROM domain_list
  WHERE domain IS NOT NULL AND trim(domain, {LIST_WHITESPACE_SQL}) <> ''
"""


def qualifying_captures_sql(crawl_predicate: str = "crawl = 'CC-MAIN-2025-30'") -> str:
    """DuckDB: eligible captures of listed domains (repeats kept)."""
    return f"""
  SELECT * FROM capture_index
  WHERE {crawl_predicate} AND subset = 'warc' AND fetch_status = 200
    AND content_mime_detected = 'text/html' AND content_digest IS NOT NULL AND url IS NOT NULL
    AND url_host_registered_domain IN (SELECT domain_norm FROM ({LISTED_ENTRIES_SQL}))
"""


KEPT_CAPTURES_SQL = f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY content_digest
      ORDER BY fetch_time DESC NULLS LAST, url ASC NULLS LAST,
               warc_filename ASC NULLS LAST, warc_record_offset ASC NULLS LAST{tail_order_sql(tail_for(KEPT_COLUMNS))}) AS rn
    FROM ({qualifying_captures_sql()})
  ) WHERE rn = 1
"""


def export_from_storage(
    spark: SparkSession,
    index_root: str,
    list_path: str,
    results: str,
    crawl: str = DEFAULT_CRAWL,
    subset: str = DEFAULT_SUBSET,
    overwrite: bool = False,
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
    broadcast: bool | None = None,
    statuses: Sequence[int] = DEFAULT_STATUSES,
    mimes: Sequence[str] = DEFAULT_MIMES,
) -> str:
    """The export as run against storage: partitioned index root and CSV list folder.

    Attaches only the crawl/subset folder (other partitions are never
    listed), requires at least one data file in it, reads every CSV under
    ``list_path`` and writes ``<results>/<crawl>-cdx-json/``.
    """
    partition = attach_crawl_partition(spark, index_root, crawl, subset)
    require_data_files(partition, crawl, subset)
    domains = scan_domain_list(spark, list_path)
    return run_cdx_export(partition, domains, results, crawl, subset, overwrite, max_records_per_file, broadcast, statuses, mimes)
