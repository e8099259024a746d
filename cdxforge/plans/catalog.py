"""The index as a partitioned table of the session's catalog, kept in step with its files.

Partitions are added, moved and dropped as metadata alone: the table is external, so no statement here
changes a file.  There are a few partitions per crawl, so their names fit the driver.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdxforge.operators.filters import DEFAULT_CRAWL, DEFAULT_SUBSET
from cdxforge.plans.export import run_cdx_export
from cdxforge.schemas import INDEX_PARTITION_COLUMNS, INDEX_SCHEMA
from cdxforge.sources.index import MissingPartitionError, scan_capture_index


def _text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _decoded(name: Column) -> Column:
    """A name whose special characters are written as %XX; a plus sign stands for itself."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _partition(crawl: str, subset: str) -> str:
    return f"PARTITION (crawl = {_text(crawl)}, subset = {_text(subset)})"


def create_index_table(spark: SparkSession, table: str, root: str) -> None:
    """An external table over the index files below ``root``, without any partition yet."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INDEX_SCHEMA.fields)
    by = ", ".join(INDEX_PARTITION_COLUMNS)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({by}) LOCATION {_text(root)}")


def add_partition(spark: SparkSession, table: str, crawl: str, subset: str, location: str) -> None:
    """List a partition; one that is listed already stays as it is."""
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {_partition(crawl, subset)} LOCATION {_text(location)}")


def has_partition(spark: SparkSession, table: str, crawl: str, subset: str) -> bool:
    """Whether the catalog lists the partition; reads no file."""
    return bool(spark.sql(f"SHOW PARTITIONS {table} {_partition(crawl, subset)}").take(1))


def listed_partitions(spark: SparkSession, table: str) -> set[tuple[str, str]]:
    """The (crawl, subset) pairs that the catalog lists."""
    parts = F.split("partition", "/")
    names = [F.regexp_replace(F.get(parts, F.lit(i)), "^[^=]*=", "") for i in range(len(INDEX_PARTITION_COLUMNS))]
    return {tuple(r) for r in spark.sql(f"SHOW PARTITIONS {table}").select(*[_decoded(n) for n in names]).collect()}


def sync_index_catalog(spark: SparkSession, table: str, root: str) -> DataFrame:
    """Give the table exactly the partitions that hold captures, each at its own folder below ``root``.

    One row per partition listed before or holding captures: crawl, subset, action ('kept', 'added' or
    'dropped') and ``n_captures``, the rows that the table now returns for it.  Captures without a crawl or
    subset belong to no partition.
    """
    listed = listed_partitions(spark, table)
    stored = scan_capture_index(spark, root).where(F.col("crawl").isNotNull() & F.col("subset").isNotNull())
    files = stored.groupBy(*INDEX_PARTITION_COLUMNS).agg(_decoded(F.min("_metadata.file_path")).alias("file"))
    folders = {(r.crawl, r.subset): r.file.rsplit("/", 1)[0] for r in files.collect()}
    for pair in sorted(listed - set(folders)):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_partition(*pair)}")
    for pair, folder in sorted(folders.items()):
        add_partition(spark, table, *pair, folder)
        if pair in listed:
            spark.sql(f"ALTER TABLE {table} {_partition(*pair)} SET LOCATION {_text(folder)}")
    spark.catalog.refreshTable(table)
    actions = [(*p, "dropped" if p not in folders else "kept" if p in listed else "added") for p in sorted(listed | set(folders))]
    counts = spark.table(table).groupBy(*INDEX_PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    report = spark.createDataFrame(actions, "crawl string, subset string, action string")
    return report.join(counts, list(INDEX_PARTITION_COLUMNS), "left").select(
        "crawl", "subset", "action", F.coalesce("n", F.lit(0)).cast("long").alias("n_captures")
    )


def export_from_catalog(
    spark: SparkSession, table: str, domain_list: DataFrame, results: str, crawl: str = DEFAULT_CRAWL, subset: str = DEFAULT_SUBSET, **options
) -> str:
    """Run the export on the catalog table; a partition that is not listed raises before any file is read."""
    if not has_partition(spark, table, crawl, subset):
        raise MissingPartitionError(f"table {table} has no partition crawl={crawl}/subset={subset}")
    return run_cdx_export(spark.table(table), domain_list, results, crawl, subset, **options)
