"""Submitted domain lists: one-column CSV files with a header."""

from pyspark.sql import DataFrame, SparkSession

from cdxforge.schemas import DOMAIN_LIST_SCHEMA


def scan_domain_list(spark: SparkSession, path: str) -> DataFrame:
    """Read every CSV file under ``path`` as one ``domain`` column.

    Comma separator, '"' quote and backslash escape; the header line is
    skipped and empty lines give no row.  ``multiLine`` keeps carriage
    returns and tabs that sit inside quotes, and surrounding white space is
    kept exactly as stored.  A quoted empty field ``""`` is an empty entry,
    not NULL: the NULL marker is set to a NUL character, which a text list
    cannot hold, so only missing lines are missing entries.
    """
    return (
        spark.read.schema(DOMAIN_LIST_SCHEMA)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", "\\")
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
