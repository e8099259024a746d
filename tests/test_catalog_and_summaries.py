"""The catalog table, the clustered copy, stored crawl summaries and vanished pages, on made-up captures."""

import uuid

import pytest
from pyspark.sql import functions as F

from cdxforge.plans import catalog, clustered, crawl_summaries, fetch, vanished
from cdxforge.plans.crawl_compare import ALL_CRAWLS
from cdxforge.sources.index import MissingPartitionError
from cdxforge.sources.cdx_files import read_cdx_lines
from cdxforge.sources.tables import read_capture_index_table
from tests.conftest import duck_for
from tests.test_incremental_and_history import _domains, _index

CRAWL = "CC-MAIN-2025-30"


def _table() -> str:
    return f"t{uuid.uuid4().hex}"


def test_catalog_follows_the_files_whatever_their_names(spark, tmp_dir):
    crawls = [CRAWL, "a b", "100%", "x:y", "it's", "a+b", "A b"]
    index = _index(spark, *[("a.com", f"https://a.com/{n}", 1, f"sha1:{n}", {"crawl": c}) for n, c in enumerate(crawls)])
    root, table = f"{tmp_dir}/index", _table()
    index.write.partitionBy("crawl", "subset").parquet(root)
    catalog.create_index_table(spark, table, root)
    catalog.add_partition(spark, table, "a b", "warc", f"{root}/elsewhere")
    catalog.add_partition(spark, table, "CC-MAIN-2025-3", "warc", root)
    with pytest.raises(MissingPartitionError):
        catalog.export_from_catalog(spark, table, _domains(spark, "a.com"), f"{tmp_dir}/results")
    report = {r.crawl: (r.action, r.n_captures) for r in catalog.sync_index_catalog(spark, table, root).collect()}
    assert report == {c: ("added", 1) for c in crawls} | {"a b": ("kept", 1), "CC-MAIN-2025-3": ("dropped", 0)}
    again = catalog.sync_index_catalog(spark, table, root).collect()
    assert sorted((r.crawl, r.action) for r in again) == sorted((c, "kept") for c in crawls)
    path = catalog.export_from_catalog(spark, table, _domains(spark, "a.com"), f"{tmp_dir}/results")
    assert read_cdx_lines(spark, path).count() == 1
    assert spark.read.parquet(root).count() == len(crawls)


def test_clustered_copy_is_matched_without_shuffling_it(spark, tmp_dir):
    rows = [(f"d{n % 5}.com", f"https://d{n % 5}.com/{n}", 1, f"sha1:{n}", {}) for n in range(60)]
    index, table = _index(spark, *rows, (None, "https://x/", 1, "sha1:x", {})), _table()
    clustered.cluster_index_by_domain(index.limit(30), table, f"{tmp_dir}/copy", 16)
    clustered.cluster_index_by_domain(index.subtract(index.limit(30)), table, f"{tmp_dir}/copy", 16)
    listed = _domains(spark, "d1.com", "www.d3.com", "D1.com", None).withColumn("domain_norm", F.regexp_replace(F.lower("domain"), "^www[.]", ""))
    matched = clustered.match_in_buckets(spark.table(table), listed)
    assert matched.count() == 24
    # Only the list moves: once to drop repeats, once to its buckets.
    plan = matched._jdf.queryExecution().executedPlan().toString()
    index_side = plan[plan.index("ShuffledHashJoin") :].split("Bucketed: true")[0]
    assert "Exchange" not in index_side and "Sort" not in index_side


def test_summaries_answer_for_any_choice_of_crawls(spark, sf001, tmp_dir):
    index = read_capture_index_table(spark, sf001)
    for crawl in (*ALL_CRAWLS, ALL_CRAWLS[0]):
        crawl_summaries.add_crawl(index, tmp_dir, crawl)
    got = crawl_summaries.estimate_crawl_overlap(spark, tmp_dir, ALL_CRAWLS).collect()
    want = duck_for(sf001).execute(crawl_summaries.EXACT_CRAWL_OVERLAP_SQL).fetchall()
    assert sorted(map(tuple, got)) == sorted(want)
    one = crawl_summaries.estimate_crawl_overlap(spark, tmp_dir, [CRAWL, CRAWL]).collect()
    assert all(r.est_any == r.est_all for r in one)
    with pytest.raises(crawl_summaries.MissingSummaryError):
        crawl_summaries.estimate_crawl_overlap(spark, tmp_dir, ["CC-MAIN-2025-3"])


def test_estimates_of_large_domains_stay_within_their_error(spark, tmp_dir):
    n = 200_000
    crawls = [spark.range(i * n // 4, n + i * n // 4).select(F.lit("big.com").alias("url_host_registered_domain"), F.concat(F.lit("u"), "id").alias("url"), F.lit(f"c{i}").alias("crawl"), F.lit("warc").alias("subset")) for i in range(2)]
    odd = spark.createDataFrame([("null.com", None, "c0", "warc"), ("empty.com", "", "c0", "warc"), ("empty.com", "", "c1", "warc")], crawls[0].schema.simpleString()[7:-1])
    for i in (1, 0):
        crawl_summaries.add_crawl(crawls[0].union(crawls[1]).union(odd), tmp_dir, f"c{i}")
    got = {r.domain: (r.est_any, r.est_all) for r in crawl_summaries.estimate_crawl_overlap(spark, tmp_dir, ["c0", "c1"]).collect()}
    assert got["null.com"] == (0, 0) and got["empty.com"] == (1, 1)
    assert abs(got["big.com"][0] - 1.25 * n) < 0.05 * 1.25 * n and abs(got["big.com"][1] - 0.75 * n) < 0.05 * 1.25 * n


def test_fate_of_vanished_pages(spark):
    old = {"crawl": "CC-MAIN-2025-26"}
    now = {
        "unseen": [], "alive": [404, 304], "fine": [204], "moved": [404, 301], "gone": [500, 410], "failed": [503], "unknown": [None],
    }
    rows = [("a.com", f"https://a.com/{u}", day, f"sha1:{u}{day}", old) for u in now for day in (1, 2)]
    rows += [("b.com", f"https://a.com/{u}", 3, "sha1:n", {"fetch_status": s, "subset": "other"}) for u, seen in now.items() for s in seen]
    lost = vanished.vanished_pages(_index(spark, *rows), _domains(spark, "a.com", "a.com")).collect()
    fates = {r.url.rsplit("/")[-1]: r.fate for r in lost}
    assert fates == {"unseen": "unseen", "moved": "moved", "gone": "gone", "failed": "failed", "unknown": "failed"}
    assert all(f'"sha1:{r.url.rsplit("/")[-1]}2"' in r.cdx_record for r in lost) and len(lost) == 5


def test_locators_are_found_whatever_their_number(spark, sf001):
    lines, index = spark.read.parquet(f"{sf001}/cdx_lines.parquet"), read_capture_index_table(spark, sf001)
    # Made-up lines: the same records under digests that the index lacks.
    lines = lines.union(lines.select(F.regexp_replace("line", '"digest":"sha1:', '"digest":"sha1:made-up-')))
    small, large = (sorted(map(tuple, fetch.check_export_locators(lines, index, limit).collect())) for limit in (1 << 26, 0))
    assert small == large and {r[-1] for r in small} == {True, False}


def test_a_large_domain_fills_more_buckets_of_a_larger_copy(spark, tmp_dir):
    rows = [("d.com", f"https://d.com/{n}", 1, f"sha1:{n}", {}) for n in range(500)]
    table = _table()
    clustered.cluster_index_by_domain(_index(spark, *rows), table, f"{tmp_dir}/copy", 64)
    copy = spark.table(table)
    assert copy.select("url_salt").distinct().count() == 32
    assert clustered.match_in_buckets(copy, _domains(spark, "d.com").withColumn("domain_norm", F.col("domain"))).count() == 500
