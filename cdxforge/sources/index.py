"""The directory-partitioned Parquet capture index.

The index lives under ``<root>/crawl=<crawl>/subset=<subset>/``.  A whole-index
scan discovers the partitions; attaching one partition reads its leaf folder
with ``basePath`` so that no other partition folder is ever listed and the
partition columns still come from the path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdxforge.schemas import INDEX_SCHEMA


class MissingPartitionError(RuntimeError):
    """Raised when a crawl/subset partition holds no data file."""


def partition_dir(root: str, crawl: str, subset: str) -> str:
    """Leaf folder of one crawl/subset partition."""
    return f"{root.rstrip('/')}/crawl={crawl}/subset={subset}"


def scan_capture_index(spark: SparkSession, root: str) -> DataFrame:
    """Read the whole partitioned index under the declared schema."""
    return spark.read.schema(INDEX_SCHEMA).parquet(root)


def attach_crawl_partition(spark: SparkSession, root: str, crawl: str, subset: str) -> DataFrame:
    """Read exactly one crawl/subset partition, listing only its folder.

    A folder that does not exist raises ``PATH_NOT_FOUND`` instead of giving
    an empty result; attaching twice simply reads the same files again.
    """
    return (
        spark.read.schema(INDEX_SCHEMA)
        .option("basePath", root.rstrip("/"))
        .parquet(partition_dir(root, crawl, subset))
    )


def require_data_files(partition: DataFrame, crawl: str, subset: str) -> list[str]:
    """The data files behind a partition read; raise when there are none."""
    files = partition.inputFiles()
    if not files:
        raise MissingPartitionError(f"partition crawl={crawl}/subset={subset} holds no data file")
    return files


def require_partition_rows(index: DataFrame, crawl: str, subset: str) -> None:
    """Raise unless the index has a row in crawl/subset.

    Used when the index is one table rather than partition folders; the
    filter reaches the Parquet reader, so only matching row groups are read.
    """
    hit = index.where((F.col("crawl") == F.lit(crawl)) & (F.col("subset") == F.lit(subset))).limit(1)
    if not hit.select(F.lit(1)).take(1):
        raise MissingPartitionError(f"partition crawl={crawl}/subset={subset} holds no data")


def register_crawl_partition(
    spark: SparkSession, root: str, registry: DataFrame, crawl: str, subset: str
) -> DataFrame:
    """Expose one partition and verify it before an export runs.

    Reads only the partition's folder, raises when it has no data file, and
    returns one row: crawl, subset, whether the registry lists the pair
    (repeats count once) and how many captures the partition holds.
    Registering twice gives the same row.
    """
    partition = attach_crawl_partition(spark, root, crawl, subset)
    require_data_files(partition, crawl, subset)
    listed = registry.where((F.col("crawl") == F.lit(crawl)) & (F.col("subset") == F.lit(subset))).select(
        F.lit(1).alias("is_registration"), F.lit(0).alias("is_capture")
    )
    captures = partition.select(F.lit(0).alias("is_registration"), F.lit(1).alias("is_capture"))
    return listed.unionByName(captures).agg(
        F.lit(crawl).alias("crawl"),
        F.lit(subset).alias("subset"),
        (F.coalesce(F.sum("is_registration"), F.lit(0)) > 0).alias("registered"),
        F.coalesce(F.sum("is_capture"), F.lit(0)).cast("long").alias("n_captures"),
    )
