"""Exports of new content only: what a past export holds is not exported, and so not downloaded, again.

Past exports are read for their digests alone, which are written once as a table.
When they fit a broadcast by their measured size, captures of exported content are dropped
where they are scanned.  A longer table is joined on the digest, the key by which the export
keeps one capture anyway, so it adds no shuffle of captures.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdxforge.operators.dedup import latest_per_digest
from cdxforge.operators.filters import DEFAULT_CRAWL, DEFAULT_STATUSES, DEFAULT_SUBSET
from cdxforge.operators.matching import DEFAULT_BROADCAST_LIMIT_BYTES
from cdxforge.plans.export import captures_to_export, newest_per_digest_export_sql, to_cdx_records
from cdxforge.plans.fetch import parsed_object
from cdxforge.sources.cdx_files import read_cdx_lines, write_cdx_lines
from cdxforge.sources.workspace import fresh_dir, list_dirs, path_exists

PAGE_MIMES = ("text/html", "application/xhtml+xml")

# Bytes that a broadcast digest takes: 37 characters and the overhead of a row.
_DIGEST_BYTES = 128


def exported_digests(lines: DataFrame) -> DataFrame:
    """The distinct digests of all lines that are a JSON object with a string as digest."""
    record = lines.select(parsed_object(F.col("line")).alias("record"))
    text = F.expr("schema_of_variant(record:digest)") == "STRING"
    return record.where(text).select(F.expr("cast(record:digest as string)").alias("content_digest")).distinct()


def without_exported(captures: DataFrame, digests: DataFrame, broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> DataFrame:
    """One capture per digest that is not among ``digests`` (a stored table, whose size decides how it is joined)."""
    if digests.count() * _DIGEST_BYTES <= broadcast_limit_bytes:
        return latest_per_digest(captures.join(F.broadcast(digests), "content_digest", "left_anti"))
    return latest_per_digest(captures).join(digests.hint("merge"), "content_digest", "left_anti")


def incremental_export(
    index: DataFrame,
    domain_list: DataFrame,
    past_lines: DataFrame,
    crawl: str = DEFAULT_CRAWL,
    subset: str = DEFAULT_SUBSET,
    statuses: Sequence[int] = DEFAULT_STATUSES,
    mimes: Sequence[str] = PAGE_MIMES,
) -> DataFrame:
    """The export's records (column ``cdx_record``) whose content no line of ``past_lines`` has, not yet written."""
    spark = index.sparkSession
    path = fresh_dir(spark, "exported-digests")
    exported_digests(past_lines).write.parquet(path)
    captures = captures_to_export(index, domain_list, crawl, subset, statuses, mimes)
    return to_cdx_records(without_exported(captures, spark.read.parquet(path)))


def past_exports(spark: SparkSession, results: str) -> list[str]:
    """The folders of all finished exports under a results folder."""
    folders = [f"{results.rstrip('/')}/{name}" for name in list_dirs(spark, results) if "-cdx-json" in name]
    return [f for f in folders if path_exists(spark, f"{f}/_SUCCESS")]


def run_incremental_export(
    index: DataFrame,
    domain_list: DataFrame,
    results: str,
    crawl: str = DEFAULT_CRAWL,
    subset: str = DEFAULT_SUBSET,
    statuses: Sequence[int] = DEFAULT_STATUSES,
    mimes: Sequence[str] = PAGE_MIMES,
) -> str:
    """Export what no finished export under ``results`` holds into the next ``<crawl>-cdx-json-run<number>`` there.

    Earlier folders are only read.  An unfinished one counts neither as past nor as free.
    """
    spark = index.sparkSession
    past = past_exports(spark, results)
    lines = read_cdx_lines(spark, past[0]) if past else spark.createDataFrame([], "line string")
    for folder in past[1:]:
        lines = lines.union(read_cdx_lines(spark, folder))
    prefix = f"{crawl}-cdx-json-run"
    runs = [name[len(prefix) :] for name in list_dirs(spark, results) if name.startswith(prefix)]
    number = max([int(n) for n in runs if n.isdigit()], default=0) + 1
    records = incremental_export(index, domain_list, lines, crawl, subset, statuses, mimes)
    return write_cdx_lines(records, f"{results.rstrip('/')}/{prefix}{number:06d}")


# Reference SQL (DuckDB): the export of web pages whose digest is in no JSON line of cdx_lines.
NEW_CONTENT_EXPORT_SQL = newest_per_digest_export_sql(
    content_predicate="""content_mime_detected IN ('text/html', 'application/xhtml+xml')
    AND content_digest NOT IN (
      SELECT json_extract_string(line, '$.digest') FROM cdx_lines
      WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND json_type(line, '$.digest') = 'VARCHAR' END)"""
)
