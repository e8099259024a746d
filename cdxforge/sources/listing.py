"""Listing the files of an export folder without reading their content."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdxforge.functions.text import base_name
from cdxforge.sources.workspace import hidden_dirs

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("size", T.LongType(), True),
        T.StructField("modified", T.TimestampType(), True),
    ]
)


def list_export_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per non-empty data file under ``path`` and its subfolders.

    Uses the ``binaryFile`` source for its metadata columns only, so file
    content is never read.  Names starting with '_' or '.' are skipped, as
    are zero-byte files; folders with such names are searched.  A missing folder gives no rows instead of an error.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load([path, *hidden_dirs(spark, path)])
            .select("path", "length", "modificationTime")
        )
        files.schema  # resolve now so a missing folder is caught here
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LISTING_SCHEMA)
        raise
    name = base_name(F.col("path"))
    return files.where(
        (F.col("length") > 0) & ~name.startswith("_") & ~name.startswith(".")
    ).select(
        name.alias("name"),
        F.col("path"),
        F.col("length").cast("long").alias("size"),
        F.col("modificationTime").alias("modified"),
    )
