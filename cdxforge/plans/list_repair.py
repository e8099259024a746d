"""Repairing a submitted list: every entry gets the registered domain it most likely means.

Entries typed as web addresses, subdomains or with dots at the end match nothing as they are.
Each entry is offered in all readings, from the entry itself down to its last label, and the
longest that is some capture's registered domain wins.  The readings, a few per entry, probe the
index in one semi join; nothing pairs entries with captures.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdxforge.plans.export import LISTED_ENTRIES_SQL
from cdxforge.plans.list_quality import entries_per_normalized, listed_domains_seen

# A domain name has 253 characters at most, so it has 127 labels at most.
MAX_LABELS = 127


def host_part(entry: Column) -> Column:
    """``entry`` without scheme, without what follows the host, and without dots at the end."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(entry, r"^https?://", ""), r"(?s)[/?#:].*", ""), r"[.]+\z", "")


def readings(entry: Column) -> Column:
    """The entry, its host part and every part of that which follows a dot, as an array."""
    labels = F.split(host_part(entry), "[.]")
    last = F.when(F.size(labels) > MAX_LABELS, F.slice(labels, -MAX_LABELS, MAX_LABELS)).otherwise(labels)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(last)), lambda i: F.array_join(F.slice(last, i, F.size(last)), "."))
    return F.array_distinct(F.concat(F.array(entry, host_part(entry)), suffixes))


def repair_domain_list(index: DataFrame, domains: DataFrame) -> DataFrame:
    """Per distinct normalized entry: its raw rows and the registered domain it stands for, or NULL.

    NULL and blank entries give no row.
    """
    entries = entries_per_normalized(domains)
    options = entries.select(F.col("domain_norm").alias("entry"), F.explode(readings(F.col("domain_norm"))).alias("domain_norm"))
    seen = listed_domains_seen(index, options)
    found = options.join(seen, F.col("domain_norm") == F.col("_seen_domain")).groupBy("entry").agg(
        F.max_by("domain_norm", F.length("domain_norm")).alias("domain")
    )
    return entries.join(found, F.col("domain_norm") == F.col("entry"), "left").select("domain_norm", "n_entries", "domain")


def write_repaired_list(repaired: DataFrame, path: str) -> str:
    """Write each domain found once, as a CSV list with a header that an export can read."""
    repaired.where("domain is not null").select("domain").distinct().write.mode("errorifexists").option("header", True).option("escape", "\\").csv(path)
    return path


# Reference SQL (DuckDB): the longest reading of each entry that is a registered domain.
REPAIRED_LIST_SQL = rf"""
WITH e AS (SELECT domain_norm, count(*) AS n_entries FROM ({LISTED_ENTRIES_SQL}) GROUP BY 1),
h AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(domain_norm, '^https?://', ''), '[/?#:].*', '', 's'), '[.]+$', '') AS host FROM e),
r AS (SELECT domain_norm, domain_norm AS reading FROM h
      UNION SELECT domain_norm, host FROM h
      UNION SELECT domain_norm, substr(host, CAST(i AS BIGINT) + 1) FROM (SELECT *, unnest(range(1, length(host) + 1)) AS i FROM h)
            WHERE host[i] = '.')
SELECT e.domain_norm, e.n_entries, (SELECT arg_max(reading, length(reading)) FROM r WHERE r.domain_norm = e.domain_norm
       AND reading IN (SELECT url_host_registered_domain FROM capture_index)) AS domain
FROM e
"""
