"""Matching captures against a normalized domain list.

The match is a left semi join on ``url_host_registered_domain``: each capture
appears at most once however often its domain is listed, and no list column
is added.  Whether the list side is broadcast is decided from a measured
upper bound of its size, not from a guess: small lists become a broadcast
hash join (short ones also a pushed-down IN filter), large ones (millions of
entries) a sort-merge join.  One registered domain may hold a large share of
the index, so that join spreads every domain over several partitions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdxforge.functions.domains import MATCH_WHITESPACE, is_kept_entry, normalize_domain

# Lists whose measured size stays below this are broadcast.
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Lists with at most this many entries are also applied as an IN filter on the
# scan, so Parquet statistics can skip row groups of unlisted domains (the
# index is sorted by URL key, which keeps a domain's captures together).
DEFAULT_PUSHDOWN_LIMIT = 1000

# Per-row overhead assumed for a string key in a broadcast hash relation.
_ROW_OVERHEAD_BYTES = 64


class EmptyDomainListError(RuntimeError):
    """Raised when no list entry survives normalization."""


def drop_blank_domains(domains: DataFrame, chars: str = MATCH_WHITESPACE) -> DataFrame:
    """Drop NULL entries and entries that are empty after stripping ``chars``."""
    return domains.where(is_kept_entry(F.col("domain"), chars))


def normalize_domains(domains: DataFrame, chars: str = MATCH_WHITESPACE) -> DataFrame:
    """Raw ``domain`` plus ``domain_norm`` for every non-blank entry (not distinct)."""
    kept = drop_blank_domains(domains, chars)
    return kept.select(F.col("domain"), normalize_domain(F.col("domain"), chars).alias("domain_norm"))


@dataclass(frozen=True)
class ListSize:
    """Normalized entries and an upper bound of their distinct size in bytes."""

    entries: int
    bytes_upper_bound: int


def measure_list(domains_norm: DataFrame) -> ListSize:
    """Count normalized entries and bound their in-memory size (one small pass)."""
    row = domains_norm.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.octet_length("domain_norm")), F.lit(0)).alias("b"),
    ).first()
    n, b = int(row["n"]), int(row["b"])
    return ListSize(n, b + n * _ROW_OVERHEAD_BYTES)


def measure_raw_list(domain_list: DataFrame, chars: str = MATCH_WHITESPACE) -> tuple[int, ListSize]:
    """Raw row count and the normalized entries' size, in one pass over the raw list."""
    kept = is_kept_entry(F.col("domain"), chars)
    norm = normalize_domain(F.col("domain"), chars)
    row = domain_list.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(kept).alias("n"),
        F.coalesce(F.sum(F.when(kept, F.octet_length(norm))), F.lit(0)).alias("b"),
    ).first()
    n, b = int(row["n"]), int(row["b"])
    return int(row["raw"]), ListSize(n, b + n * _ROW_OVERHEAD_BYTES)


def require_entries(size: ListSize) -> None:
    """Abort when the normalized list is empty."""
    if size.entries == 0:
        raise EmptyDomainListError("no domain list entry survives normalization")


# How many join partitions a registered domain's captures are spread over when the
# list is too long to broadcast.
JOIN_SALTS = 8


def match_long_list(index: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join of one scan of ``index`` with a long list, with every domain spread over several partitions.

    Captures get a salt from their URL and each list entry is repeated for every
    salt, so a domain that holds a large share of the index is not one partition.
    """
    salted = index.withColumn("_salt", F.coalesce(F.pmod(F.xxhash64("url"), F.lit(JOIN_SALTS)), F.lit(0)))
    entries = keys.distinct().withColumn("_listed_salt", F.explode(F.sequence(F.lit(0), F.lit(JOIN_SALTS - 1))))
    cond = (F.col("url_host_registered_domain") == F.col("_listed_domain")) & (F.col("_salt") == F.col("_listed_salt"))
    return salted.join(entries.hint("merge"), cond, "left_semi").drop("_salt")


def match_domains(
    index: DataFrame,
    domains_norm: DataFrame,
    broadcast: bool | None = None,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
    size: ListSize | None = None,
    pushdown_limit: int = DEFAULT_PUSHDOWN_LIMIT,
) -> DataFrame:
    """Captures whose registered domain equals a normalized entry (semi join).

    ``broadcast``: True broadcasts the list; False plans a sort-merge join
    (a ``merge`` hint, so a low static size estimate cannot broadcast a large
    list; adaptive execution may still switch to a broadcast from measured
    run-time sizes); None decides from ``size`` (measured if not given)
    against ``broadcast_limit_bytes``.

    A list of at most ``pushdown_limit`` entries (by measurement) is also
    applied as an ``isin`` filter, which reaches the Parquet reader; the
    semi join still decides the result.  Streams rely on adaptive skew handling.
    """
    keys = domains_norm.select(F.col("domain_norm").alias("_listed_domain"))
    if broadcast is None or (size is not None and pushdown_limit > 0):
        size = size or measure_list(domains_norm)
    if broadcast is None:
        broadcast = size.bytes_upper_bound <= broadcast_limit_bytes
    if size is not None and 0 < size.entries <= pushdown_limit:
        listed = [r[0] for r in keys.distinct().collect() if r[0] is not None]
        index = index.where(F.col("url_host_registered_domain").isin(listed))
    if not broadcast and not index.isStreaming:
        return match_long_list(index, keys)
    keys = F.broadcast(keys) if broadcast else keys.hint("merge")
    cond = F.col("url_host_registered_domain") == F.col("_listed_domain")
    return index.join(keys, cond, "left_semi")


# Reference SQL (DuckDB): captures of listed domains, each once.
MATCH_DOMAINS_SQL = """
SELECT * FROM capture_index
WHERE url_host_registered_domain IN (
  SELECT regexp_replace(lower(trim(domain, ' ' || chr(9) || chr(13) || chr(10))), '^www[.]', '')
  FROM domain_list WHERE domain IS NOT NULL AND trim(domain, ' ' || chr(9) || chr(13) || chr(10)) <> '')
"""
