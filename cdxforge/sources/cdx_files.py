"""CDX exports on storage: gzip text files with one JSON object per line.

Writing never clears an existing folder unless asked, and never forces a
single file: every task writes its own gzip file, capped by
``maxRecordsPerFile`` so that files stay of moderate size (gzip cannot be
split, so each file is one read task later).

Reading validates every line with JVM-side expressions: a flat JSON object
whose twelve CDX keys each hold a string, with digit-only numbers and a
14-digit timestamp.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cdxforge.schemas import CDX_COLUMNS, CDX_KEYS, CDX_SCHEMA

# Default cap on records per output file (about 100 MB of gzip at ~100 B each).
DEFAULT_MAX_RECORDS_PER_FILE = 1_000_000


def export_dir(results: str, crawl: str) -> str:
    """The export folder for one crawl under a results folder."""
    return f"{results.rstrip('/')}/{crawl}-cdx-json"


def write_cdx_lines(
    records: DataFrame,
    path: str,
    overwrite: bool = False,
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
) -> str:
    """Write the ``cdx_record`` column as gzip text files under ``path``.

    Fails if ``path`` exists unless ``overwrite``; with overwrite only the new
    files remain.  No header line is written.
    """
    (
        records.select(F.col("cdx_record").alias("value"))
        .write.mode("overwrite" if overwrite else "errorifexists")
        .option("compression", "gzip")
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", max_records_per_file)
        .text(path)
    )
    return path


def write_cdx_jsonl_gz(
    records: DataFrame,
    results: str,
    crawl: str,
    overwrite: bool = False,
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
) -> str:
    """Write export records under ``<results>/<crawl>-cdx-json/``; return that folder."""
    return write_cdx_lines(records, export_dir(results, crawl), overwrite, max_records_per_file)


def read_cdx_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every text line under ``path`` as column ``line`` (gzip is decoded)."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


# A flat JSON object whose values are all strings, anchored at both ends so
# nothing may follow the closing brace; possessive quantifiers keep the match
# linear on long URLs.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PAIR = rf"\s*+{_JSON_STRING}\s*+:\s*+{_JSON_STRING}\s*+"
FLAT_STRING_OBJECT = rf"^\s*+\{{{_PAIR}(?:,{_PAIR})*+\}}\s*+\z"

# Shape of a well-formed record as the VARIANT parser reports it: exactly the
# twelve keys, each once, each holding a string.
CDX_VARIANT_SCHEMA = "OBJECT<" + ", ".join(
    (f"`{k}`" if "-" in k else k) + ": STRING" for k in sorted(CDX_KEYS)
) + ">"


def is_blank_line(line: Column) -> Column:
    """True for empty or white-space-only lines."""
    return ~F.coalesce(line.rlike(r"\S"), F.lit(False))


def is_valid_cdx_line(line: Column) -> Column:
    """True when a line is one well-formed CDX record.

    Exactly the twelve keys (any order, none repeated, no others), every
    value a string, timestamp of 14 ASCII digits, status, length and offset
    non-empty digit strings, and urlkey, url, digest and filename non-empty.
    White space between tokens is allowed.  Strict JSON parsing (the VARIANT
    parser) rejects bad escapes, raw control characters and repeated keys;
    the anchored pattern rejects anything after the object.
    """
    shape = line.rlike(FLAT_STRING_OBJECT) & (
        F.schema_of_variant(F.try_parse_json(line)) == F.lit(CDX_VARIANT_SCHEMA)
    )
    rec = F.from_json(line, CDX_SCHEMA)
    values = (
        rec["timestamp"].rlike(r"^[0-9]{14}\z")
        & rec["status"].rlike(r"^[0-9]+\z")
        & rec["length"].rlike(r"^[0-9]+\z")
        & rec["offset"].rlike(r"^[0-9]+\z")
        & (F.length(rec["urlkey"]) > 0)
        & (F.length(rec["url"]) > 0)
        & (F.length(rec["digest"]) > 0)
        & (F.length(rec["filename"]) > 0)
    )
    # The JSON decode only runs on lines that already have the right shape.
    return F.when(F.coalesce(shape, F.lit(False)), F.coalesce(values, F.lit(False))).otherwise(F.lit(False))


def decode_written_lines(lines: DataFrame) -> DataFrame:
    """The twelve fields of every line the export may have written, JSON nulls included."""
    null = _JSON_STRING + "|null"
    pair = rf"\s*+{_JSON_STRING}\s*+:\s*+(?:{null})\s*+"
    flat = F.col("line").rlike(rf"^\s*+\{{{pair}(?:,{pair})*+\}}\s*+\z")
    types = F.replace(F.schema_of_variant(F.try_parse_json("line")), F.lit(": VOID"), F.lit(": STRING"))
    rec = F.from_json(F.col("line"), CDX_SCHEMA)
    written = lines.where(F.coalesce(flat & (types == CDX_VARIANT_SCHEMA), F.lit(False)))
    return written.select(*[rec[k].alias(c) for k, c in zip(CDX_KEYS, CDX_COLUMNS)])


def classify_cdx_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``: 'empty', 'invalid' or 'valid' for each ``line``."""
    return lines.withColumn(
        "status",
        F.when(is_blank_line(F.col("line")), F.lit("empty"))
        .when(is_valid_cdx_line(F.col("line")), F.lit("valid"))
        .otherwise(F.lit("invalid")),
    )


def decode_cdx_lines(lines: DataFrame) -> DataFrame:
    """The twelve decoded fields of the valid lines of ``lines``."""
    valid = lines.where(is_valid_cdx_line(F.col("line")))
    rec = F.from_json(F.col("line"), CDX_SCHEMA)
    return valid.select(*[rec[k].alias(c) for k, c in zip(CDX_KEYS, CDX_COLUMNS)])


def read_cdx_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's gzipped JSON lines back as the twelve CDX fields."""
    return decode_cdx_lines(read_cdx_lines(spark, path))


@dataclass
class CdxExportRead:
    """Decoded records plus how many lines were dropped as empty or invalid."""

    records: DataFrame
    n_dropped: int


def load_cdx_export(spark: SparkSession, path: str) -> CdxExportRead:
    """Read an export and count the lines its decoding drops."""
    lines = read_cdx_lines(spark, path)
    dropped = lines.where(~is_valid_cdx_line(F.col("line"))).count()
    return CdxExportRead(decode_cdx_lines(lines), dropped)


def count_cdx_records(lines: DataFrame) -> DataFrame:
    """Exact line counts: all lines, and lines with a non-white-space character."""
    return lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~is_blank_line(F.col("line"))).alias("n_nonempty"),
    )


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line once, with how often it occurs (``n``) and its ``status``."""
    return classify_cdx_lines(lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")))


def _line_counts() -> dict[str, Column]:
    """The counts of ``validate_cdx_lines`` over distinct lines, by name."""

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    def having(status: str, value: Column) -> Column:
        return total(F.when(F.col("status") == status, value))

    return {
        "n_lines": total(F.col("n")),
        "n_empty": having("empty", F.col("n")),
        "n_invalid": having("invalid", F.col("n")),
        "n_valid": having("valid", F.col("n")),
        "n_repeated": having("valid", F.col("n") - 1),
    }


def validate_cdx_lines(lines: DataFrame) -> DataFrame:
    """Count empty, invalid, valid and repeated valid lines.

    Identical lines are grouped first (map-side combined, so an export
    written twice shuffles each distinct line once per task) and each
    distinct line is classified once; ``n_repeated`` is valid lines minus
    distinct valid lines.
    """
    return _distinct_lines(lines).agg(*[count.alias(name) for name, count in _line_counts().items()])


def quarantine_cdx_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write each empty or invalid line once, with its status and count, as a Parquet table.

    Returns the counts of ``validate_cdx_lines``, taken in the same pass.
    """
    counts = _line_counts()
    seen = Observation()
    watched = _distinct_lines(lines).observe(seen, *[count.alias(name) for name, count in counts.items()])
    watched.where(F.col("status") != "valid").write.mode("errorifexists").parquet(path)
    found = seen.get
    return lines.sparkSession.createDataFrame([tuple(found.get(name, 0) for name in counts)], ", ".join(f"{name} long" for name in counts))
