"""Reports on the objects of a results bucket or an export folder.

Input is a listing with ``key``, ``size`` and ``last_modified`` (a table of
object-store metadata, or ``sources.listing`` output renamed).  Folder
markers (keys ending in '/') and zero-byte objects are never data files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdxforge.functions.cdx import utc_text
from cdxforge.functions.text import base_name, format_bytes, parent_folder

DEFAULT_EXPORT_PREFIX = "results/CC-MAIN-2025-30-cdx-json/"


def _is_data_file() -> Column:
    return ~F.col("key").endswith("/") & (F.col("size") > 0)


def _modified_text(listing: DataFrame) -> Column:
    return utc_text(F.col("last_modified"), listing.schema["last_modified"].dataType, "-", " ", ":")


def describe_files(listing: DataFrame) -> DataFrame:
    """Base name, UTC modification text and gzip flag for every listed object."""
    name = base_name(F.col("key"))
    return listing.select(
        "key",
        name.alias("name"),
        _modified_text(listing).alias("modified"),
        name.endswith(".gz").alias("is_gzip"),
    )


DESCRIBE_FILES_SQL = """
SELECT key, regexp_extract(key, '[^/]*$') AS name,
       strftime(timezone('UTC', last_modified), '%Y-%m-%d %H:%M:%S') AS modified,
       ends_with(regexp_extract(key, '[^/]*$'), '.gz') AS is_gzip
FROM export_listing
"""


def format_sizes(listing: DataFrame) -> DataFrame:
    """Readable size text for every listed object."""
    return listing.select("key", "size", format_bytes(F.col("size")).alias("size_text"))


def _export_files(listing: DataFrame, prefix: str) -> DataFrame:
    return listing.where(F.col("key").startswith(prefix) & _is_data_file())


def export_size_summary(listing: DataFrame, prefix: str = DEFAULT_EXPORT_PREFIX) -> DataFrame:
    """File count, total bytes and mean size of one export folder; no row when empty."""
    return (
        _export_files(listing, prefix)
        .agg(
            F.count(F.lit(1)).alias("total_files"),
            F.sum("size").cast("long").alias("total_size"),
        )
        .where(F.col("total_files") > 0)
        .select("total_files", "total_size", (F.col("total_size") / F.col("total_files")).cast("double").alias("avg_size"))
    )


def format_bytes_sql(size: str) -> str:
    """DuckDB expression printing ``size`` like ``format_bytes``."""
    parts = [f"WHEN {size} < 1024 THEN printf('%.2f B', CAST({size} AS DOUBLE))"]
    for i, unit in enumerate(("KB", "MB", "GB", "TB"), start=1):
        parts.append(f"WHEN {size} < {1024 ** (i + 1)} THEN printf('%.2f {unit}', {size} / {float(1024**i)})")
    return "CASE " + " ".join(parts) + f" ELSE printf('%.2f PB', {size} / {float(1024**5)}) END"


FORMAT_BYTES_SQL = f"SELECT key, size, {format_bytes_sql('size')} AS size_text FROM export_listing"


EXPORT_SIZE_SUMMARY_SQL = """
SELECT count(*) AS total_files, CAST(sum(size) AS BIGINT) AS total_size, sum(size) / count(*) AS avg_size
FROM export_listing
WHERE starts_with(key, 'results/CC-MAIN-2025-30-cdx-json/') AND NOT ends_with(key, '/') AND size > 0
HAVING count(*) > 0
"""


def export_files_by_prefix(listing: DataFrame) -> DataFrame:
    """Per folder of a bucket: data files, bytes, first and last write."""
    return (
        listing.where(_is_data_file())
        .groupBy(parent_folder(F.col("key")).alias("folder"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("size").cast("long").alias("total_size"),
            F.min("last_modified").alias("first_modified"),
            F.max("last_modified").alias("last_modified"),
        )
    )


EXPORT_FILES_BY_PREFIX_SQL = """
SELECT regexp_extract(key, '^(.*/)', 1) AS folder, count(*) AS n_files, CAST(sum(size) AS BIGINT) AS total_size,
       min(last_modified) AS first_modified, max(last_modified) AS last_modified
FROM export_listing WHERE NOT ends_with(key, '/') AND size > 0 GROUP BY 1
"""


def export_report(listing: DataFrame, prefix: str = DEFAULT_EXPORT_PREFIX) -> DataFrame:
    """Per-file name, size, readable size and UTC time of one export, in name order."""
    files = _export_files(listing, prefix)
    return files.select(
        base_name(F.col("key")).alias("name"),
        F.col("size").cast("long").alias("size"),
        format_bytes(F.col("size")).alias("size_text"),
        _modified_text(files).alias("modified"),
    ).orderBy(F.col("name").asc())


EXPORT_REPORT_SQL = f"""
SELECT regexp_extract(key, '[^/]*$') AS name, size, {format_bytes_sql('size')} AS size_text,
       strftime(timezone('UTC', last_modified), '%Y-%m-%d %H:%M:%S') AS modified
FROM export_listing
WHERE starts_with(key, 'results/CC-MAIN-2025-30-cdx-json/') AND NOT ends_with(key, '/') AND size > 0
ORDER BY name
"""


def print_export_report(listing: DataFrame, prefix: str = DEFAULT_EXPORT_PREFIX, out=print) -> DataFrame:
    """Print totals (or that the folder is empty) and return the per-file report.

    Only the one-row summary reaches the driver; the per-file rows stay a
    DataFrame for the caller to show or write.
    """
    sizes = export_size_summary(listing, prefix)
    summary = sizes.select("total_files", *(format_bytes(F.col(c)).alias(c) for c in ("total_size", "avg_size"))).first()
    if summary is None:
        out(f"No files found under {prefix}")
    else:
        out(
            f"Total files: {summary['total_files']}  Total size: {summary['total_size']}  "
            f"Average size: {summary['avg_size']}"
        )
    return export_report(listing, prefix)
