"""Keeping the best row of each group: newest capture per digest and its variants.

Top-1 per group is a ``row_number`` window filtered to rank 1.  Spark plans it
with a ``WindowGroupLimit`` on both sides of the shuffle, so every map task
forwards at most one row per group: a digest shared by thousands of domains
(parked pages, soft 404s) costs one row per task, not one per capture.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_rank_in_group"


# After the documented keys, ties are broken by the columns present in the
# frame, in this fixed order, so the winner never depends on row order or
# partitioning.  The record's own fields come first, in the order in which the
# index has them, then the join key and the partition columns; columns derived
# from ones already compared (host, protocol, port, path, query from the URL;
# segment from the file name) come last.  A frame narrowed to the export's
# columns therefore picks a winner whose exported fields equal those of the
# whole-row winner.
DETERMINISTIC_TAIL = (
    "url_surtkey",
    "fetch_status",
    "content_mime_type",
    "content_mime_detected",
    "content_charset",
    "content_languages",
    "warc_record_length",
    "url_host_registered_domain",
    "crawl",
    "subset",
    "url_host_name",
    "url_protocol",
    "url_port",
    "url_path",
    "url_query",
    "warc_segment",
)


def tail_for(columns: Sequence[str]) -> tuple[str, ...]:
    """The part of the deterministic tail present in ``columns``."""
    return tuple(c for c in DETERMINISTIC_TAIL if c in columns)


def capture_order(
    tie_break: Sequence[str] = ("url", "warc_filename", "warc_record_offset"),
    columns: Sequence[str] | None = None,
) -> list[Column]:
    """Newest ``fetch_time`` first with NULL last, then ``tie_break`` ascending, NULL last.

    With ``columns`` (the frame's columns) the order continues with the
    deterministic tail, restricted to columns present and not yet used.
    """
    keys = list(tie_break)
    if columns is not None:
        keys += [c for c in tail_for(columns) if c not in keys]
    return [F.col("fetch_time").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in keys]


def tail_order_sql(columns: Sequence[str] = DETERMINISTIC_TAIL) -> str:
    """The deterministic tail as a DuckDB ORDER BY continuation."""
    return "".join(f", {c} ASC NULLS LAST" for c in columns)


# The export's order: newest first, ties by url, archive file and offset.
DIGEST_TIE_BREAK = ("url", "warc_filename", "warc_record_offset")

# Within one URL the URL itself cannot break ties, but the digest can.
URL_TIE_BREAK = ("warc_filename", "warc_record_offset", "content_digest", "warc_record_length")


def _rank_keys(columns: Sequence[str], tie_break: Sequence[str]) -> list[str]:
    return list(tie_break) + [c for c in tail_for(columns) if c not in tie_break]


def rank_struct(df: DataFrame, tie_break: Sequence[str] = DIGEST_TIE_BREAK, payload: dict | None = None) -> Column:
    """A struct whose ascending order is ``capture_order`` (plus the tail).

    Descending time and NULL-last keys become (is NULL, value) pairs, so
    ``min`` of the struct is the first capture; ``payload`` columns ride
    along at the end.  This lets one aggregation pick a group's winner
    instead of a separate window over the same rows.
    """
    keys = _rank_keys(df.columns, tie_break)
    fields = [F.col("fetch_time").isNull().alias("no_time"), (-F.unix_micros("fetch_time")).alias("neg_time")]
    for i, c in enumerate(keys):
        fields += [F.col(c).isNull().alias(f"k{i}_null"), F.col(c).alias(f"k{i}")]
    for name, col in (payload or {}).items():
        fields.append(col.alias(name))
    return F.struct(*fields)


def ranked_values(rank: Column, columns: Sequence[str], tie_break: Sequence[str] = DIGEST_TIE_BREAK) -> dict[str, Column]:
    """The columns that ``rank_struct`` compared, by name, read back from its struct for a frame with ``columns``."""
    values = {c: rank[f"k{i}"] for i, c in enumerate(_rank_keys(columns, tie_break))}
    return values | {"fetch_time": F.timestamp_micros(-rank["neg_time"])}


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_per_digest(captures: DataFrame) -> DataFrame:
    """One capture per non-NULL content digest: the newest, with the fixed tie-break."""
    with_digest = captures.where(F.col("content_digest").isNotNull())
    return keep_first(with_digest, ["content_digest"], capture_order(DIGEST_TIE_BREAK, with_digest.columns))


def latest_per_digest_within_domain(captures: DataFrame) -> DataFrame:
    """One capture per (registered domain, digest): shared content stays once per domain."""
    with_digest = captures.where(F.col("content_digest").isNotNull())
    return keep_first(
        with_digest,
        ["url_host_registered_domain", "content_digest"],
        capture_order(DIGEST_TIE_BREAK, with_digest.columns),
    )


def latest_capture_per_url(captures: DataFrame) -> DataFrame:
    """One capture per exact URL: newest, ties by archive file, offset, digest and length."""
    with_url = captures.where(F.col("url").isNotNull())
    return keep_first(with_url, ["url"], capture_order(URL_TIE_BREAK, with_url.columns))


# Reference SQL (DuckDB): newest capture per digest over the whole index.
LATEST_PER_DIGEST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY content_digest ORDER BY fetch_time DESC NULLS LAST,
         url ASC NULLS LAST, warc_filename ASC NULLS LAST, warc_record_offset ASC NULLS LAST{tail_order_sql()}) AS rn
  FROM capture_index WHERE content_digest IS NOT NULL) WHERE rn = 1
"""
