"""Batched export against per-batch exports, and the merge being idempotent."""

import os


from cdxforge.operators.matching import normalize_domains
from cdxforge.plans import batched, crawl_compare, reports
from cdxforge.plans.export import cdx_export
from cdxforge.sources.tables import read_capture_index_table, read_domain_list_table


def test_batches_equal_exports_of_each_batch(spark, sf001, tmp_dir):
    index, domains = read_capture_index_table(spark, sf001), read_domain_list_table(spark, sf001)
    size = 40
    out = os.path.join(tmp_dir, "batched")
    got = batched.run_batched_cdx_export(spark, index, domains, out, batch_size=size)
    entries = sorted({r.domain_norm for r in normalize_domains(domains).collect()}, key=lambda s: s.encode())
    want = []
    for i in range(0, len(entries), size):
        chunk = spark.createDataFrame([(d,) for d in entries[i : i + size]], "domain string")
        want += [(i // size, r.cdx_record) for r in cdx_export(index, chunk).collect()]
    rows = sorted((r.batch, r.cdx_record) for r in got.collect())
    assert rows == sorted(want)
    ranks = batched.rank_entries(domains).orderBy("rank").collect()
    assert [r.domain_norm for r in ranks] == entries and [r.rank for r in ranks] == list(range(len(entries)))
    # A restart redoes no finished batch and ignores an unfinished attempt
    # (made up here: a folder without a _SUCCESS marker).
    os.makedirs(os.path.join(out, "batch=1", "attempt=unfinished"))
    with open(os.path.join(out, "batch=1", "attempt=unfinished", "part-0.txt"), "w") as f:
        f.write("made-up partial line\n")
    before = sorted(os.listdir(os.path.join(out, "batch=0")))
    again = batched.run_batched_cdx_export(spark, index, domains, out, batch_size=size)
    assert sorted((r.batch, r.cdx_record) for r in again.collect()) == rows
    assert sorted(os.listdir(os.path.join(out, "batch=0"))) == before
    assert "attempt=unfinished" in os.listdir(os.path.join(out, "batch=1"))


def test_merge_twice_is_a_no_op(spark, sf001, tmp_dir):
    index, domains = read_capture_index_table(spark, sf001), read_domain_list_table(spark, sf001)
    path = os.path.join(tmp_dir, "stored")
    older = reports.qualifying_matched(index, domains, crawl_compare.OLDER_CRAWL)
    newer = reports.qualifying_matched(index, domains, crawl_compare.NEWER_CRAWL)
    crawl_compare.write_newest_per_digest(crawl_compare.newest_per_digest_table(older), path)
    first = sorted(map(tuple, crawl_compare.merge_into_stored(spark, path, crawl_compare.newest_per_digest_table(newer)).collect()))
    second = sorted(map(tuple, crawl_compare.merge_into_stored(spark, path, crawl_compare.newest_per_digest_table(newer)).collect()))
    assert first == second
    assert sorted(map(tuple, crawl_compare.read_newest_per_digest(spark, path).collect())) == second
    assert sorted(os.listdir(path)) == ["version=0", "version=1"]
    assert len({r[0] for r in first}) == len(first)
    assert {r[6] for r in first} <= {crawl_compare.OLDER_CRAWL, crawl_compare.NEWER_CRAWL}
