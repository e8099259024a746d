"""Ready-to-run jobs over a folder of project tables.

Every function here takes ``(spark, tables)``, where ``tables`` is a folder
holding one Parquet file per table (``capture_index.parquet``,
``domain_list.parquet``, ``crawl_partitions.parquet``,
``export_listing.parquet``, ``cdx_lines.parquet``), runs one job with its
default parameters over the whole tables and returns the result as a
DataFrame.  Jobs that write files put them in a new folder under the
session's checkpoint folder (see ``sources.workspace``).
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdxforge.functions.cdx import project_cdx_fields as cdx_fields
from cdxforge.functions.cdx import serialize_cdx_json as serialize
from cdxforge.operators import dedup, filters, matching, ranges, sampling, sketches
from cdxforge.plans import (
    batched,
    clustered,
    crawl_compare,
    crawl_summaries,
    export,
    fetch,
    incremental,
    index_profile,
    list_quality,
    list_repair,
    listing_reports,
    mirrors,
    reports,
    url_lookup,
    vanished,
    versions,
)
from cdxforge.sources import cdx_files
from cdxforge.sources.tables import read_capture_index_table, read_domain_list_table, read_table
from cdxforge.sources.workspace import fresh_dir

log = logging.getLogger(__name__)

CRAWL = filters.DEFAULT_CRAWL
SUBSET = filters.DEFAULT_SUBSET


def _index(spark: SparkSession, tables: str) -> DataFrame:
    return read_capture_index_table(spark, tables)


def _domains(spark: SparkSession, tables: str) -> DataFrame:
    return read_domain_list_table(spark, tables)


def _partition(spark: SparkSession, tables: str) -> DataFrame:
    return filters.filter_crawl_subset(_index(spark, tables), CRAWL, SUBSET)


def _kept(spark: SparkSession, tables: str) -> DataFrame:
    return export.kept_captures(_index(spark, tables), _domains(spark, tables), CRAWL, SUBSET)


def _qualifying(spark: SparkSession, tables: str) -> DataFrame:
    return reports.qualifying_matched(_index(spark, tables), _domains(spark, tables), CRAWL, SUBSET)


def _per_domain(spark: SparkSession, tables: str) -> DataFrame:
    return reports.pages_per_domain(_kept(spark, tables))


# --- the export -------------------------------------------------------------


def cdx_export(spark: SparkSession, tables: str) -> DataFrame:
    """Run the guarded export, write it as gzip JSON lines and read the lines back."""
    path = export.run_cdx_export(_index(spark, tables), _domains(spark, tables), fresh_dir(spark, "results"))
    return cdx_files.read_cdx_lines(spark, path).select(F.col("line").alias("cdx_record"))


def cdx_export_records(spark: SparkSession, tables: str) -> DataFrame:
    """The guarded export's records without writing them."""
    return export.cdx_export(_index(spark, tables), _domains(spark, tables))


def write_cdx_jsonl_gz(spark: SparkSession, tables: str) -> DataFrame:
    """Write the export's records under <results>/<crawl>-cdx-json/ and read them back."""
    records = export.cdx_export(_index(spark, tables), _domains(spark, tables))
    path = cdx_files.write_cdx_jsonl_gz(records, fresh_dir(spark, "results"), CRAWL)
    return cdx_files.read_cdx_lines(spark, path).select(F.col("line").alias("cdx_record"))


def multi_crawl_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export across all three crawls, written under one folder and read back."""
    out = fresh_dir(spark, "multi-crawl-export")
    path = export.run_multi_crawl_export(
        _index(spark, tables), _domains(spark, tables), crawl_compare.ALL_CRAWLS, out
    )
    return cdx_files.read_cdx_lines(spark, path).select(F.col("line").alias("cdx_record"))


def batched_cdx_export(spark: SparkSession, tables: str) -> DataFrame:
    """The export in batches of 100,000 distinct entries, each batch in its own folder."""
    return batched.run_batched_cdx_export(
        spark, _index(spark, tables), _domains(spark, tables), fresh_dir(spark, "batched-export")
    )


def build_url_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Sort the export by URL key into blocks that can be read alone, and read all of them back."""
    path = fresh_dir(spark, "url-lookup")
    return url_lookup.read_records(url_lookup.build_url_lookup(cdx_export_records(spark, tables), path), path)


def incremental_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export only pages whose content no past export line holds, into a folder of its own."""
    lines = read_table(spark, tables, "cdx_lines")
    records = incremental.incremental_export(_index(spark, tables), _domains(spark, tables), lines)
    path = cdx_files.write_cdx_jsonl_gz(records, fresh_dir(spark, "results"), CRAWL)
    return cdx_files.read_cdx_lines(spark, path).select(F.col("line").alias("cdx_record"))


def cluster_index_by_domain(spark: SparkSession, tables: str) -> DataFrame:
    """Copy the index into buckets by registered domain, and run the export from the copy."""
    index, table = _index(spark, tables), f"clustered_index_{uuid.uuid4().hex}"
    clustered.cluster_index_by_domain(index, table, fresh_dir(spark, "clustered-index"), clustered.buckets_for(index))
    return clustered.export_from_clustered(spark, table, _domains(spark, tables))


def export_vanished_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Pages that the newest crawl has lost, with their last good copy, written as a table and as export lines."""
    return vanished.run_vanished_export(_index(spark, tables), _domains(spark, tables), fresh_dir(spark, "vanished-pages"))


def group_mirror_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Listed domains that serve the same site, with the first name of each group."""
    return mirrors.group_mirror_domains(_index(spark, tables), _domains(spark, tables))


def estimate_crawl_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each crawl's URLs per domain, and estimate from the summaries how many any and all crawls hold."""
    store = fresh_dir(spark, "crawl-summaries")
    for crawl in crawl_compare.ALL_CRAWLS:
        crawl_summaries.add_crawl(_index(spark, tables), store, crawl)
    return crawl_summaries.estimate_crawl_overlap(spark, store, crawl_compare.ALL_CRAWLS)


def sample_export(spark: SparkSession, tables: str) -> DataFrame:
    """A reproducible 1 % sample of the export's records (seed 42)."""
    return sampling.hash_sample(cdx_export_records(spark, tables), "cdx_record", 0.01, 42)


def preview_records(spark: SparkSession, tables: str) -> DataFrame:
    """The first five export records by urlkey then digest, decoded into fields."""
    first = _kept(spark, tables).orderBy(F.asc_nulls_last("url_surtkey"), "content_digest").limit(5)
    lines = export.to_cdx_records(first).select(F.col("cdx_record").alias("line"))
    return cdx_files.decode_written_lines(lines).orderBy(F.asc_nulls_last("urlkey"), "digest")


# --- operators of the export, over the whole index ---------------------------


def filter_crawl_subset(spark: SparkSession, tables: str) -> DataFrame:
    """Captures of the default crawl and subset."""
    return filters.filter_crawl_subset(_index(spark, tables), CRAWL, SUBSET)


def filter_fetch_status(spark: SparkSession, tables: str) -> DataFrame:
    """Captures with HTTP status 200."""
    return filters.filter_fetch_status(_index(spark, tables))


def filter_detected_mime(spark: SparkSession, tables: str) -> DataFrame:
    """Captures detected as exactly text/html."""
    return filters.filter_detected_mime(_index(spark, tables))


def filter_complete_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Captures with a digest and a URL."""
    return filters.filter_complete_captures(_index(spark, tables))


def match_domains(spark: SparkSession, tables: str) -> DataFrame:
    """All captures whose registered domain is on the normalized list."""
    return matching.match_domains(_index(spark, tables), matching.normalize_domains(_domains(spark, tables)))


def latest_per_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Newest capture per digest over the whole index."""
    return dedup.latest_per_digest(_index(spark, tables))


def project_cdx_fields(spark: SparkSession, tables: str) -> DataFrame:
    """The twelve CDX fields of every capture."""
    return cdx_fields(_index(spark, tables))


def serialize_cdx_json(spark: SparkSession, tables: str) -> DataFrame:
    """CDX JSON lines of every capture of the default partition."""
    return serialize(_partition(spark, tables))


# --- the domain list ---------------------------------------------------------


def count_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows of the list."""
    return export.count_domains(_domains(spark, tables))


def drop_blank_domains(spark: SparkSession, tables: str) -> DataFrame:
    """List entries that are neither NULL nor blank."""
    return matching.drop_blank_domains(_domains(spark, tables)).select("domain")


def normalize_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Non-blank entries with their normalized form."""
    return matching.normalize_domains(_domains(spark, tables))


def domain_list_stats(spark: SparkSession, tables: str) -> DataFrame:
    """One-row profile of the list."""
    return list_quality.domain_list_stats(_domains(spark, tables))


def duplicate_list_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized values reached by several raw entries."""
    return list_quality.duplicate_list_entries(_domains(spark, tables))


def invalid_list_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized values that are not plain host names."""
    return list_quality.invalid_list_entries(_domains(spark, tables))


def unmatched_list_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Entries matching no capture of the default partition."""
    return list_quality.unmatched_list_entries(_index(spark, tables), _domains(spark, tables), CRAWL, SUBSET)


def suggest_registered_domain(spark: SparkSession, tables: str) -> DataFrame:
    """Registered domains for entries that are subdomains."""
    return list_quality.suggest_registered_domain(_index(spark, tables), _domains(spark, tables))


def repair_domain_list(spark: SparkSession, tables: str) -> DataFrame:
    """The registered domain each entry stands for; the repaired list is written, ready for an export."""
    path = fresh_dir(spark, "list-repairs")
    list_repair.repair_domain_list(_index(spark, tables), _domains(spark, tables)).write.parquet(path)
    repaired = spark.read.parquet(path)
    log.info("repaired list: %s", list_repair.write_repaired_list(repaired, fresh_dir(spark, "repaired-list")))
    return repaired


def entry_yield(spark: SparkSession, tables: str) -> DataFrame:
    """Per distinct entry: captures, qualifying captures and exported pages."""
    return list_quality.entry_yield(_index(spark, tables), _domains(spark, tables), CRAWL, SUBSET)


# --- reports on the export ----------------------------------------------------


def pages_per_domain(spark: SparkSession, tables: str) -> DataFrame:
    """Exported pages per registered domain."""
    return _per_domain(spark, tables)


def pages_per_domain_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Exact p50/p90/p99/max of exported pages per domain."""
    return reports.pages_per_domain_stats(_per_domain(spark, tables))


def approx_pages_per_domain_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based p50/p90/p99 and exact max of pages per domain."""
    return reports.approx_pages_per_domain_quantiles(_per_domain(spark, tables))


def pages_per_domain_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Domains per power-of-two page-count bucket."""
    return reports.pages_per_domain_histogram(_per_domain(spark, tables))


def top_domains_by_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 domains with most exported pages."""
    return reports.top_domains_by_pages(_per_domain(spark, tables), 20)


def host_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Exported pages per domain and host name."""
    return reports.host_breakdown(_kept(spark, tables))


def domain_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Per domain, oldest and newest exported capture."""
    return reports.domain_freshness(_kept(spark, tables))


def language_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Exported pages per content language."""
    return reports.language_breakdown(_kept(spark, tables))


def charset_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Exported pages per character set, case ignored."""
    return reports.charset_breakdown(_kept(spark, tables))


def export_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Past export lines against a fresh export: per digest only past, only new, same or changed."""
    return reports.export_drift(read_table(spark, tables, "cdx_lines"), cdx_export_records(spark, tables))


def segment_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Records, bytes and archive files the export needs per crawl segment."""
    return reports.segment_demand(_kept(spark, tables))


def eligible_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Survivors of each export stage."""
    return reports.eligible_funnel(_index(spark, tables), _domains(spark, tables), CRAWL, SUBSET)


def digests_shared_across_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Content shared by several listed domains, with the credited domain."""
    return reports.digests_shared_across_domains(_qualifying(spark, tables))


def pages_lost_to_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Per domain, how qualifying captures shrink to exported pages."""
    return reports.pages_lost_to_dedup(_qualifying(spark, tables))


def latest_per_digest_within_domain(spark: SparkSession, tables: str) -> DataFrame:
    """Newest capture per (domain, digest)."""
    return crawl_compare.latest_per_digest_within_domain(_qualifying(spark, tables))


def latest_capture_per_url(spark: SparkSession, tables: str) -> DataFrame:
    """Newest qualifying capture per URL."""
    return crawl_compare.latest_capture_per_url(_qualifying(spark, tables))


# --- across crawls ----------------------------------------------------------


def crawl_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Coverage per listed domain and crawl, written as a table and read back."""
    table = crawl_compare.crawl_coverage(_index(spark, tables), _domains(spark, tables))
    path = fresh_dir(spark, "crawl-coverage")
    table.write.parquet(path)
    return spark.read.parquet(path)


def export_diff_by_crawl(spark: SparkSession, tables: str) -> DataFrame:
    """Digests only in the older crawl, only in the newer, and in both, per domain."""
    return crawl_compare.export_diff_by_crawl(_index(spark, tables), _domains(spark, tables))


def recrawl_changed_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Listed pages whose newest content differs between two crawls."""
    return crawl_compare.recrawl_changed_pages(_index(spark, tables), _domains(spark, tables))


def merge_latest_per_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Store the older crawl's winners, then merge the newer crawl into them in place."""
    index, domains = _index(spark, tables), _domains(spark, tables)
    path = fresh_dir(spark, "newest-per-digest")
    older = reports.qualifying_matched(index, domains, crawl_compare.OLDER_CRAWL, SUBSET)
    newer = reports.qualifying_matched(index, domains, crawl_compare.NEWER_CRAWL, SUBSET)
    crawl_compare.write_newest_per_digest(crawl_compare.newest_per_digest_table(older), path)
    return crawl_compare.merge_into_stored(spark, path, crawl_compare.newest_per_digest_table(newer))


def page_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of every listed page, from when to when it was seen."""
    return versions.page_version_history(_index(spark, tables), _domains(spark, tables))


def url_content_changes(spark: SparkSession, tables: str) -> DataFrame:
    """URLs seen with several digests across all crawls."""
    return index_profile.url_content_changes(_index(spark, tables))


# --- the index ---------------------------------------------------------------


def verify_partition(spark: SparkSession, tables: str) -> DataFrame:
    """Registered partitions for the default crawl and subset; raises on none."""
    return index_profile.verify_partition(read_table(spark, tables, "crawl_partitions"), CRAWL, SUBSET)


def partition_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Registered partitions against partitions holding captures."""
    return index_profile.partition_inventory(read_table(spark, tables, "crawl_partitions"), _index(spark, tables))


def index_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """NULLs per partition and column."""
    return index_profile.index_null_profile(_index(spark, tables))


def duplicate_index_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Exact repeated rows per partition."""
    return index_profile.duplicate_index_rows(_index(spark, tables))


def status_by_domain(spark: SparkSession, tables: str) -> DataFrame:
    """Captures per domain, crawl, subset and status."""
    return index_profile.status_by_domain(_index(spark, tables))


def mime_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Declared against detected media types in the default partition."""
    return index_profile.mime_mismatch(_partition(spark, tables))


def captures_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Captures and URLs per crawl and UTC day."""
    return index_profile.captures_per_day(_index(spark, tables))


def late_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Captures fetched before each crawl's main window."""
    return index_profile.late_captures(_index(spark, tables))


def boilerplate_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests shared by 50 or more domains."""
    return index_profile.boilerplate_digests(_index(spark, tables), 50)


def frequent_domains(spark: SparkSession, tables: str) -> DataFrame:
    """Domains holding at least 1 % of the default partition."""
    return sketches.frequent_domains(_partition(spark, tables), 0.01)


def approx_distinct_urls_per_domain(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct URLs per domain in the default partition."""
    return sketches.approx_distinct_urls_per_domain(_partition(spark, tables))


def approx_distinct_digests_per_crawl(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct digests per partition."""
    return sketches.approx_distinct_digests_per_crawl(_index(spark, tables))


# --- ranges and archives -------------------------------------------------------


def plan_range_fetch(spark: SparkSession, tables: str) -> DataFrame:
    """Typed byte ranges of the export, written once; per-file totals are written alongside."""
    path = fresh_dir(spark, "planned-ranges")
    ranges.plan_range_fetch(_kept(spark, tables)).write.parquet(path)
    planned = spark.read.parquet(path)
    totals = ranges.warc_file_demand(planned).select("filename", "n_records", "total_bytes")
    totals.write.parquet(fresh_dir(spark, "range-totals"))
    return planned


def warc_file_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Records and bytes needed per archive file."""
    return ranges.warc_file_demand(ranges.plan_range_fetch(_kept(spark, tables)))


def coalesce_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Touching or overlapping ranges merged per archive file."""
    return ranges.coalesce_ranges(ranges.plan_range_fetch(_kept(spark, tables)))


def fetch_read_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Merged reads of the export grouped into download tasks of about 64 MiB per archive file."""
    return ranges.fetch_read_plan(ranges.plan_range_fetch(_kept(spark, tables)))


def check_export_locators(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each locator of past export lines is still in the index."""
    return fetch.check_export_locators(read_table(spark, tables, "cdx_lines"), _index(spark, tables))


# --- past exports and listings ------------------------------------------------


def validate_cdx_export(spark: SparkSession, tables: str) -> DataFrame:
    """Good and bad line counts of past export lines; bad lines are quarantined."""
    lines = read_table(spark, tables, "cdx_lines")
    path = fresh_dir(spark, "cdx-quarantine")
    log.info("quarantined lines go to %s", path)
    return cdx_files.quarantine_cdx_lines(lines, path)


def describe_files(spark: SparkSession, tables: str) -> DataFrame:
    """Display fields of every listed object."""
    return listing_reports.describe_files(read_table(spark, tables, "export_listing"))


def format_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Readable size of every listed object."""
    return listing_reports.format_sizes(read_table(spark, tables, "export_listing"))


def export_size_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Files, bytes and mean size of the default export folder."""
    return listing_reports.export_size_summary(read_table(spark, tables, "export_listing"))


def export_files_by_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Data files, bytes and write times per bucket folder."""
    return listing_reports.export_files_by_prefix(read_table(spark, tables, "export_listing"))


def export_report(spark: SparkSession, tables: str) -> DataFrame:
    """Print the default export's totals and return its per-file report."""
    return listing_reports.print_export_report(read_table(spark, tables, "export_listing"))
