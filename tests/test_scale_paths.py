"""A long list and a hot domain: both join strategies give the same export."""

from pyspark.sql import functions as F

from cdxforge.plans.export import cdx_export
from cdxforge.sources.tables import read_capture_index_table


def test_long_list_with_hot_domain_same_under_both_joins(spark, sf001):
    index = read_capture_index_table(spark, sf001)
    # The list is derived from the index: every registered domain (one of them
    # holds a large share of the captures), its www. and padded upper-case
    # variants, and made-up entries for hosts that are not registered domains.
    domains = index.select(F.col("url_host_registered_domain").alias("d")).where(F.col("d").isNotNull()).distinct()
    hosts = index.select(F.col("url_host_name").alias("h")).where(F.col("h").isNotNull()).distinct()
    entries = (
        domains.select(F.col("d").alias("domain"))
        .unionByName(domains.select(F.concat(F.lit("www."), "d").alias("domain")))
        .unionByName(domains.select(F.concat(F.lit("  "), F.upper("d"), F.lit("\t")).alias("domain")))
        .unionByName(hosts.select(F.concat(F.lit("made-up-"), "h").alias("domain")))
        .unionByName(spark.createDataFrame([(None,), ("",), ("   ",)], "domain string"))
    )
    top = index.groupBy("url_host_registered_domain").count().orderBy(F.desc("count")).first()
    assert top["count"] > 0.05 * index.count()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        shuffled_df = cdx_export(index, entries, broadcast=False)
        plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
        shuffled = sorted(r.cdx_record for r in shuffled_df.collect())
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.unset("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    broadcast = sorted(r.cdx_record for r in cdx_export(index, entries, broadcast=True).collect())
    auto = sorted(r.cdx_record for r in cdx_export(index, entries).collect())
    assert shuffled == broadcast == auto
    assert len(shuffled) > 0


def test_long_list_match_reads_the_index_once(spark, sf001):
    from cdxforge.operators.matching import match_domains, normalize_domains
    from cdxforge.sources.tables import read_domain_list_table

    index = read_capture_index_table(spark, sf001)
    domains = normalize_domains(read_domain_list_table(spark, sf001))
    salted = match_domains(index, domains, broadcast=False)
    both = match_domains(index, domains, broadcast=True)
    assert sorted(map(repr, salted.collect())) == sorted(map(repr, both.collect()))
    plan = salted._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("capture_index.parquet") == 1 and "SortMergeJoin" in plan
