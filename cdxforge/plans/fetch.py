"""Targeted downloads: fetch only the archive ranges an export names, and check them.

An export line names an archive file and a byte range.  Lines are decoded
with JVM-side JSON functions; lines without a usable locator are
quarantined; distinct ranges are fetched by ``sources.warc`` (each file read
once, in offset order) and the fetched payloads are checked against the
index's URL and SHA-1 digest with built-in hash functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdxforge.functions.digests import sha1_base32_digest
from cdxforge.operators.matching import DEFAULT_BROADCAST_LIMIT_BYTES
from cdxforge.sources.cdx_files import decode_cdx_lines
from cdxforge.sources.warc import fetch_warc_ranges
from cdxforge.sources.workspace import fresh_dir

_DIGITS = r"^[0-9]+\z"


def parsed_object(line: Column) -> Column:
    """The line as a VARIANT when it is exactly one JSON object, else NULL.

    The parser ignores what follows a complete value.  Text that may follow one in
    an array is an error in an object and the other way round, so a line that
    parses inside both holds one value and nothing else.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    value = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit("}"))), "$.line", "variant")
    return F.when(in_array.isNotNull() & F.schema_of_variant(value).startswith("OBJECT"), value)


def split_locators(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ranges, quarantined lines) from export lines.

    A line gives a range when it is one JSON object whose filename, offset
    and length are JSON strings, offset and length non-negative decimal
    integers that fit in 64 bits.  Every other line is quarantined.
    """
    parsed = lines.select("line", parsed_object(F.col("line")).alias("_v"))
    fields = parsed.select(
        "line",
        F.expr("schema_of_variant(_v:filename)").alias("_tf"),
        F.expr("schema_of_variant(_v:offset)").alias("_to"),
        F.expr("schema_of_variant(_v:length)").alias("_tl"),
        F.expr("cast(_v:filename as string)").alias("filename"),
        F.expr("cast(_v:offset as string)").alias("_offset"),
        F.expr("cast(_v:length as string)").alias("_length"),
    ).select(
        "line",
        "filename",
        "_tf",
        "_to",
        "_tl",
        F.when(F.col("_offset").rlike(_DIGITS), F.col("_offset").try_cast("long")).alias("offset"),
        F.when(F.col("_length").rlike(_DIGITS), F.col("_length").try_cast("long")).alias("length"),
    )
    ok = F.coalesce(
        (F.col("_tf") == "STRING")
        & (F.col("_to") == "STRING")
        & (F.col("_tl") == "STRING")
        & F.col("offset").isNotNull()
        & F.col("length").isNotNull(),
        F.lit(False),
    )
    ranges = fields.where(ok).select("filename", "offset", "length")
    return ranges, fields.where(~ok).select("line")


def range_fetch_export(lines: DataFrame, archive_root: str) -> DataFrame:
    """Fetch every distinct (filename, offset, length) named by export lines (lazy)."""
    ranges, _ = split_locators(lines)
    return fetch_warc_ranges(ranges.distinct(), archive_root)


def run_range_fetch_export(lines: DataFrame, archive_root: str, out: str) -> DataFrame:
    """Quarantine unusable lines, fetch the ranges and write the fetched records.

    Writes ``<out>/quarantine`` (the lines without a usable locator) and
    ``<out>/records`` (one row per distinct range, payload included) as
    Parquet (failing if they exist), and returns the written records.
    """
    mode = "errorifexists"
    ranges, quarantined = split_locators(lines)
    quarantined.write.mode(mode).parquet(f"{out}/quarantine")
    fetch_warc_ranges(ranges.distinct(), archive_root).write.mode(mode).parquet(f"{out}/records")
    return lines.sparkSession.read.parquet(f"{out}/records")


def fetch_failure_report(fetched: DataFrame) -> DataFrame:
    """Ranges and bytes per fetch outcome ('ok' or the error)."""
    return fetched.groupBy(F.coalesce(F.col("error"), F.lit("ok")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_ranges"), F.sum("length").cast("long").alias("n_bytes")
    )


def fetched_payload_check(fetched: DataFrame) -> DataFrame:
    """For successful fetches: payload size, URI match and digest match."""
    ok = fetched.where(F.col("error").isNull())
    return ok.select(
        "digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(F.col("target_uri") == F.col("url"), F.lit(False)).alias("uri_match"),
        F.coalesce(sha1_base32_digest(F.col("payload")) == F.col("digest"), F.lit(False)).alias("digest_match"),
    )


# Bytes that a locator takes in a broadcast besides its texts.
_LOCATOR_OVERHEAD_BYTES = 96


def check_export_locators(
    lines: DataFrame, index: DataFrame, broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Per distinct locator of valid lines: how many lines carry it and whether the index has it.

    The whole index is searched, whatever crawl a file's name suggests.  Locators are stored first, and
    while their measured size fits a broadcast, captures are matched where they are scanned.
    """
    spark = index.sparkSession
    keys = ["digest", "filename", "offset", "length"]
    path = fresh_dir(spark, "export-locators")
    decode_cdx_lines(lines).groupBy(
        "digest",
        "filename",
        F.col("offset").try_cast("long").alias("offset"),
        F.col("length").try_cast("long").alias("length"),
    ).agg(F.count(F.lit(1)).alias("n_lines")).write.parquet(path)
    locators = spark.read.parquet(path)
    size = locators.agg(F.sum(F.octet_length("digest") + F.octet_length("filename") + _LOCATOR_OVERHEAD_BYTES)).first()[0] or 0
    captures = index.select(
        F.col("content_digest").alias("digest"),
        F.col("warc_filename").alias("filename"),
        F.col("warc_record_offset").cast("long").alias("offset"),
        F.col("warc_record_length").cast("long").alias("length"),
    )
    wanted = locators.select(*keys)
    wanted = F.broadcast(wanted) if size <= broadcast_limit_bytes else wanted.hint("merge")
    found = captures.join(wanted, keys, "left_semi").distinct().withColumn("_found", F.lit(True))
    return locators.join(found, keys, "left").select(*keys, "n_lines", F.coalesce("_found", F.lit(False)).alias("found"))
