"""The published changes of each crawl, on made-up captures."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cdxforge.plans.export import multi_crawl_export
from cdxforge.sources.tables import read_capture_index_table, read_domain_list_table
from cdxforge.streaming import change_feed
from tests.conftest import duck_for
from tests.test_incremental_and_history import _domains, _index


def _follow(spark, captures, domains, folder, every=2):
    captures.write.mode("append").partitionBy("crawl", "subset").parquet(f"{folder}/index")
    change_feed.follow_index(spark, f"{folder}/index", domains, f"{folder}/out", f"{folder}/progress", snapshot_every=every).awaitTermination()
    return f"{folder}/out"


def test_changes_equal_exports_compared_crawl_by_crawl(spark, sf001, tmp_dir):
    index, domains = read_capture_index_table(spark, sf001), read_domain_list_table(spark, sf001)
    crawls = sorted(r.crawl for r in index.select("crawl").distinct().collect())
    for part in (crawls[:-2], crawls[-2:-1], crawls[-1:]):
        out = _follow(spark, index.where(F.col("crawl").isin(part)), domains, tmp_dir)
    got = change_feed.read_changes(spark, out).drop("batch_id").collect()
    assert sorted(map(tuple, got)) == sorted(duck_for(sf001).execute(change_feed.EXPORT_CHANGES_SQL).fetchall())
    whole = change_feed.followed_export(spark, out)
    assert sorted(r.cdx_record for r in whole.collect()) == sorted(r.cdx_record for r in multi_crawl_export(index, domains, crawls).collect())
    # The snapshot after the second batch stands for the first two; only the third is read besides.
    read = {f.split("/out/")[1].split("/attempt=")[0] for f in whole.inputFiles()}
    assert read == {"snapshots/batch_id=1", "changes/batch_id=2"}


def test_a_replayed_batch_changes_nothing(spark, tmp_dir):
    index, domains = _index(spark, ("a.com", "https://a.com/1", 1, "sha1:A", {"crawl": "c1"})), _domains(spark, "a.com")
    out = _follow(spark, index, domains, tmp_dir, every=1)
    os.makedirs(f"{out}/changes/batch_id=1/attempt=cut-short")
    before = sorted(os.listdir(f"{out}/changes/batch_id=0") + os.listdir(f"{out}/snapshots/batch_id=0"))
    change_feed.publish_batch(index, 0, domains, out, 1)
    assert sorted(os.listdir(f"{out}/changes/batch_id=0") + os.listdir(f"{out}/snapshots/batch_id=0")) == before
    assert change_feed.read_changes(spark, out).count() == change_feed.followed_export(spark, out).count() == 1
    assert change_feed.read_changes(spark, out, after=0).count() == 0
    assert change_feed.followed_export(spark, f"{tmp_dir}/nothing").count() == 0


def test_a_better_capture_with_the_same_line_is_remembered_but_not_published(spark, tmp_dir):
    def crawl(name, micros, mime="text/html"):
        time = dt.datetime(2025, 7, 1, 12, 0, 0, micros, tzinfo=dt.timezone.utc)
        same = {"warc_filename": "f", "warc_record_offset": 1, "warc_record_length": 1, "content_mime_type": mime}
        return _index(spark, ("a.com", "https://a.com/1", 1, "sha1:A", {"crawl": name, "fetch_time": time, **same}))

    domains = _domains(spark, "a.com")
    for captures in (crawl("c1", 1), crawl("c2", 5), crawl("c3", 3, "other"), crawl("c4", 9, "other")):
        out = _follow(spark, captures, domains, tmp_dir, every=3)
    assert sorted((r.crawl, r.change) for r in change_feed.read_changes(spark, out).collect()) == [("c1", "new"), ("c4", "replaced")]


def test_stored_captures_do_not_repeat_their_line(spark, tmp_dir):
    index, domains = _index(spark, ("a.com", "https://a.com/1", 1, "sha1:A", {"crawl": "c1"})), _domains(spark, "a.com")
    out = _follow(spark, index, domains, tmp_dir, every=1)
    for kind in ("changes", "snapshots"):
        assert "cdx_record" not in spark.read.parquet(f"{out}/{kind}").schema["best"].dataType.names
    # An entry with its line, as earlier versions stored it, is still read.
    kept = spark.read.parquet(f"{out}/snapshots/batch_id=0").drop("attempt")
    kept.withColumn("best", F.col("best").withField("cdx_record", F.lit("{}"))).write.parquet(f"{tmp_dir}/earlier/snapshots/batch_id=0/attempt=a")
    earlier = change_feed.followed_export(spark, f"{tmp_dir}/earlier").collect()
    assert earlier == change_feed.followed_export(spark, out).collect()
