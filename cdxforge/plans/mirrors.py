"""Listed domains that serve the same site under several names, grouped by the contents that they share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdxforge.operators.filters import DEFAULT_CRAWL, DEFAULT_SUBSET, eligible_captures
from cdxforge.operators.matching import match_domains, normalize_domains
from cdxforge.plans.export import qualifying_captures_sql
from cdxforge.plans.index_profile import BOILERPLATE_DIGESTS_SQL, boilerplate_digests
from cdxforge.sources.workspace import fresh_dir

# Contents found under this many domains say nothing about who serves a site.
BOILERPLATE_DOMAINS = 50


def _stored(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "mirrors")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def mirror_links(contents: DataFrame) -> DataFrame:
    """domain, other: both ways, domains that share at least half of the contents of each.

    ``contents`` holds distinct (domain, content_digest, n_contents).  Without boilerplate a digest has fewer
    than ``BOILERPLATE_DOMAINS`` domains, which bounds the pairs that it gives.
    """
    other = contents.select("content_digest", F.col("domain").alias("other"), F.col("n_contents").alias("n_other"))
    near = (F.col("domain") < F.col("other")) & (2 * F.least("n_contents", "n_other") >= F.greatest("n_contents", "n_other"))
    shared = contents.join(other, "content_digest").where(near).groupBy("domain", "other", "n_contents", "n_other").agg(F.count(F.lit(1)).alias("n"))
    links = shared.where(2 * F.col("n") >= F.greatest("n_contents", "n_other")).select("domain", "other")
    return _stored(links).transform(lambda one: one.union(one.select("other", "domain")))


def first_of_group(links: DataFrame) -> DataFrame:
    """domain, main_domain: the first domain, in byte order, that a chain of ``links`` reaches.

    Each step takes the first name known to a neighbour, then the first name known to that one, so that long
    chains need few steps.
    """
    names = _stored(links.groupBy("domain").agg(F.least(F.min("other"), F.col("domain")).alias("main_domain")))
    while True:
        heard = links.join(names.withColumnRenamed("domain", "other"), "other").groupBy("domain").agg(F.min("main_domain").alias("heard"))
        nearer = names.join(heard, "domain").select("domain", F.col("main_domain").alias("old"), F.least("main_domain", "heard").alias("via"))
        further = names.select(F.col("domain").alias("via"), "main_domain")
        step = _stored(nearer.join(further, "via").select("domain", "main_domain", (F.col("main_domain") != F.col("old")).alias("changed")))
        names = step.select("domain", "main_domain")
        if not step.where("changed").take(1):
            return names


def group_mirror_domains(index: DataFrame, domain_list: DataFrame, crawl: str = DEFAULT_CRAWL, subset: str = DEFAULT_SUBSET) -> DataFrame:
    """domain, main_domain, n_domains of the group and the domain's own n_contents, for domains with a mirror."""
    matched = match_domains(eligible_captures(index, crawl, subset), normalize_domains(domain_list))
    found = matched.select(F.col("url_host_registered_domain").alias("domain"), "content_digest").distinct()
    own = _stored(found.join(boilerplate_digests(index, BOILERPLATE_DOMAINS).select("content_digest"), "content_digest", "left_anti"))
    sizes = own.groupBy("domain").agg(F.count(F.lit(1)).alias("n_contents"))
    groups = first_of_group(mirror_links(own.join(sizes, "domain")))
    members = groups.groupBy("main_domain").agg(F.count(F.lit(1)).alias("n_domains"))
    return groups.join(members, "main_domain").join(sizes, "domain").select("domain", "main_domain", "n_domains", "n_contents")


# Reference SQL (DuckDB).
MIRROR_DOMAINS_SQL = f"""
WITH RECURSIVE own AS MATERIALIZED (
  SELECT DISTINCT url_host_registered_domain AS domain, content_digest FROM ({qualifying_captures_sql()})
  WHERE content_digest NOT IN (SELECT boiler.content_digest FROM ({BOILERPLATE_DIGESTS_SQL}) boiler)
), sizes AS MATERIALIZED (SELECT domain, count(*) AS n FROM own GROUP BY domain),
links AS MATERIALIZED (
  SELECT a.domain AS a, b.domain AS b FROM own a JOIN own b ON a.content_digest = b.content_digest AND a.domain <> b.domain
  JOIN sizes s ON s.domain = a.domain JOIN sizes t ON t.domain = b.domain
  GROUP BY a.domain, b.domain HAVING 2 * count(*) >= greatest(any_value(s.n), any_value(t.n))
), reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS domain, min(b) AS main_domain, count(*) AS n_domains, any_value(n) AS n_contents
FROM reach JOIN sizes ON domain = a GROUP BY a
"""
