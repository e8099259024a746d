"""Reading the project's tables from a folder holding one Parquet file per table."""

from pyspark.sql import DataFrame, SparkSession

from cdxforge.schemas import DOMAIN_LIST_SCHEMA, INDEX_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any table of the folder, under its stored schema."""
    return spark.read.parquet(table_path(folder, name))


def read_capture_index_table(spark: SparkSession, folder: str) -> DataFrame:
    """The capture index table under its declared 21-column schema."""
    return spark.read.schema(INDEX_SCHEMA).parquet(table_path(folder, "capture_index"))


def read_domain_list_table(spark: SparkSession, folder: str) -> DataFrame:
    """The submitted domain list, one row per entry."""
    return spark.read.schema(DOMAIN_LIST_SCHEMA).parquet(table_path(folder, "domain_list"))
