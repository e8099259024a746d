"""The streaming export ends equal to the batch export, across a stop and restart."""

import os

from pyspark.sql import functions as F

from cdxforge.plans.export import cdx_export
from cdxforge.sources.tables import read_capture_index_table, read_domain_list_table
from cdxforge.streaming.export_stream import compact_export, current_export, start_cdx_export_stream


def test_stream_with_restart_matches_batch(spark, sf001, tmp_dir):
    index = read_capture_index_table(spark, sf001)
    domains = read_domain_list_table(spark, sf001)
    incoming = os.path.join(tmp_dir, "incoming")
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    # Newer captures arrive first, older ones later: late data must still win when it ranks higher.
    newest_first = F.col("fetch_time") >= F.lit("2025-07-15").cast("timestamp")
    waves = [index.where(newest_first), index.where(~newest_first | F.col("fetch_time").isNull())]
    for wave in waves:
        wave.repartition(3).write.mode("append").parquet(incoming)
        q = start_cdx_export_stream(spark, incoming, domains, out, ckpt, max_files_per_trigger=2, available_now=True)
        q.awaitTermination()
    got = sorted((r.content_digest, r.cdx_record) for r in current_export(spark, out).collect())
    want = sorted(r.cdx_record for r in cdx_export(index, domains).collect())
    assert sorted(g[1] for g in got) == want
    assert len({g[0] for g in got}) == len(got)
    # Rerunning with nothing new changes nothing.
    q = start_cdx_export_stream(spark, incoming, domains, out, ckpt, available_now=True)
    q.awaitTermination()
    again = sorted((r.content_digest, r.cdx_record) for r in current_export(spark, out).collect())
    assert again == got
    snapshot = compact_export(spark, out, os.path.join(tmp_dir, "snapshot"))
    assert sorted(tuple(r) for r in spark.read.parquet(snapshot).collect()) == got


def test_stream_over_one_partition_folder(spark, sf001, tmp_dir):
    from cdxforge.sources.index import partition_dir

    index = read_capture_index_table(spark, sf001)
    domains = read_domain_list_table(spark, sf001)
    root = os.path.join(tmp_dir, "index")
    index.write.partitionBy("crawl", "subset").parquet(root)
    leaf = partition_dir(root, "CC-MAIN-2025-30", "warc")
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    q = start_cdx_export_stream(spark, leaf, domains, out, ckpt, available_now=True, partition_folder=True)
    q.awaitTermination()
    got = sorted(r.cdx_record for r in current_export(spark, out).collect())
    assert got == sorted(r.cdx_record for r in cdx_export(index, domains).collect())
