"""A copy of the index arranged by registered domain, which long lists are matched with where it lies.

The copy is bucketed by domain and by a salt taken from the URL.  A long list is spread over the same
buckets and joined there, so the index is never shuffled for the match, and a domain that
holds a large share of all captures is spread over many buckets instead of one.  Buckets and salts grow
in number with the index, not in size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdxforge.operators.dedup import latest_per_digest
from cdxforge.operators.filters import DEFAULT_CRAWL, DEFAULT_SUBSET, eligible_captures
from cdxforge.operators.matching import JOIN_SALTS, normalize_domains
from cdxforge.plans.export import EXPORT_COLUMNS, require_list, to_cdx_records
from cdxforge.schemas import INDEX_PARTITION_COLUMNS
from cdxforge.sources.index import require_partition_rows

# A task sorts the captures of one bucket, at up to 1 KB each.
ROWS_PER_BUCKET = 500_000
# The most that Spark allows by default.
MAX_BUCKETS = 100_000

_DOMAIN, _SALT = "url_host_registered_domain", "url_salt"


def buckets_for(index: DataFrame) -> int:
    """How many buckets give each about ``ROWS_PER_BUCKET`` captures (some tens of MB)."""
    return min(max(JOIN_SALTS, -(-index.count() // ROWS_PER_BUCKET)), MAX_BUCKETS)


def salts_for(buckets: int) -> int:
    """Over how many salts a table of so many buckets spreads each domain."""
    return max(JOIN_SALTS, buckets // 2)


def cluster_index_by_domain(index: DataFrame, table: str, path: str, buckets: int) -> None:
    """Write captures to the bucketed catalog table ``table`` at ``path``, or add a further crawl to it.

    A table keeps the number of buckets that it began with.  Each task writes one bucket, so a partition
    has one file per bucket, sorted by domain for the reader's statistics.
    """
    salted = index.withColumn(_SALT, F.coalesce(F.pmod(F.xxhash64("url"), F.lit(salts_for(buckets))), F.lit(0)).cast("int"))
    writer = salted.repartition(buckets, _DOMAIN, _SALT).write.mode("append").format("parquet").option("path", path)
    writer.partitionBy(*INDEX_PARTITION_COLUMNS).bucketBy(buckets, _DOMAIN, _SALT).sortBy(_DOMAIN).saveAsTable(table)


def match_in_buckets(captures: DataFrame, domains_norm: DataFrame) -> DataFrame:
    """Captures of the clustered copy whose domain is listed; only the list is shuffled.

    Each bucket's part of the list is hashed, so captures are not sorted either.  The copy itself tells
    how many salts it has.
    """
    last = captures.agg(F.max(_SALT)).first()[0] or 0
    entries = domains_norm.select(F.col("domain_norm").alias(_DOMAIN)).distinct()
    salts = F.explode(F.sequence(F.lit(0), F.lit(last))).alias(_SALT)
    return captures.join(entries.select(_DOMAIN, salts).hint("shuffle_hash"), [_DOMAIN, _SALT], "left_semi")


def export_from_clustered(
    spark: SparkSession, table: str, domain_list: DataFrame, crawl: str = DEFAULT_CRAWL, subset: str = DEFAULT_SUBSET
) -> DataFrame:
    """The export's records (column ``cdx_record``) from the clustered copy, behind the export's guards."""
    require_list(domain_list)
    index = spark.table(table)
    require_partition_rows(index, crawl, subset)
    matched = match_in_buckets(eligible_captures(index, crawl, subset), normalize_domains(domain_list))
    return to_cdx_records(latest_per_digest(matched.select(*EXPORT_COLUMNS)))
