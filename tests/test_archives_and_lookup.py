"""Fallback fetches, subset archives and URL lookups on made-up archives and export lines."""

import json
import os

from pyspark.sql import functions as F

from cdxforge.plans import recovery, subset_archive, url_lookup
from cdxforge.schemas import INDEX_SCHEMA
from cdxforge.sources import packed
from cdxforge.sources.warc import parse_warc_member
from tests.test_export_edge import _capture
from tests.test_fetch import _archives, _digest


def _at(filename, offset, length):
    return {"warc_filename": filename, "warc_record_offset": offset, "warc_record_length": length}


def test_content_comes_from_any_good_place(spark, tmp_dir):
    ranges = _archives(tmp_dir)
    places = [_at(*r[2:]) for r in ranges]
    d = [r[0] for r in ranges]
    gone = [_at("gone.warc.gz", 10 * i, 10) for i in range(30)]
    # Own places: good, missing with a good copy, wrong content with a good copy after many bad ones, none at all, only bad ones.
    own = [(d[0], places[0]), (d[1], gone[0]), (d[2], places[0]), (d[3], _at(None, None, None)), ("sha1:LOST", gone[1]), (d[4], places[4])]
    others = [(d[1], places[1], 1), (d[2], places[2], 1), *[(d[2], g, 9) for g in gone], (d[3], places[3], 2), ("sha1:LOST", places[5], 3), (None, places[6], 1)]
    kept = [_capture(n, "a.com", f"https://a.com/{n}", 5, digest, **place) for n, (digest, place) in enumerate(own)]
    more = [_capture(n, None, None, day, digest, fetch_status=301, crawl="other", **place) for n, (digest, place, day) in enumerate(others)]
    index = spark.createDataFrame(kept + more + more, INDEX_SCHEMA)
    found = recovery.fetch_with_fallback(spark.createDataFrame(kept, INDEX_SCHEMA), index, tmp_dir, f"{tmp_dir}/out").collect()
    assert {r.digest: r.outcome for r in found} == dict(zip([*d[:4], "sha1:LOST", d[4]], ["ok", "recovered", "recovered", "recovered", "lost", "ok"]))
    assert len(found) == 6 and all(r.payload is None if r.outcome == "lost" else _digest(bytes(r.payload)) == r.digest for r in found)
    assert [r.digest for r in spark.read.parquet(f"{tmp_dir}/out/lost").collect()] == ["sha1:LOST"]


def test_copied_records_equal_their_sources(spark, tmp_dir):
    ranges = [r[2:] for r in _archives(tmp_dir)]
    bad = [("gone.warc.gz", 0, 5), (ranges[0][0], 1, 20), (ranges[0][0], 10**9, 20)]
    lines = [json.dumps({"filename": f, "offset": str(o), "length": str(n)}) for f, o, n in [*ranges, *ranges, *bad]]
    data, out = spark.createDataFrame([(x,) for x in [*lines, "", "{"]], "line string"), f"{tmp_dir}/new"
    index = subset_archive.build_subset_archive(data, tmp_dir, out)
    # What a repeated task leaves behind is named by no index.
    with open(f"{out}/data/part-stray.warc.gz", "wb") as stray:
        stray.write(b"left by a lost task")
    rows = subset_archive.read_subset_archive(index, out).collect()
    assert sorted((r.source_filename, r.source_offset, r.length) for r in rows) == sorted(ranges)
    for r in rows:
        with open(os.path.join(tmp_dir, r.source_filename), "rb") as source:
            source.seek(r.source_offset)
            assert bytes(r.record) == source.read(r.length)
        assert r.target_uri == parse_warc_member(bytes(r.record))[0]
    for name in {r.filename for r in rows}:
        assert os.path.getsize(f"{out}/data/{name}") == sum(r.length for r in rows if r.filename == name)
    left_out = spark.read.parquet(f"{out}/left_out").collect()
    assert sorted(((r.source_filename, r.source_offset, r.length), r.error) for r in left_out) == sorted(zip(bad, ["missing_file", "corrupt", "out_of_range"]))


def test_a_url_is_found_in_the_blocks_that_can_hold_it(spark, tmp_dir):
    keys = ["com,a)/", "com,a)/é", "com,b)/", 'com,b)/"q"', None] + [f"org,{n:03d})/" for n in range(40)] + ["com,hot)/"] * 25
    lines = [json.dumps({"urlkey": k, "timestamp": f"2025{n:010d}", "digest": f"d{n}"}, ensure_ascii=False) for n, k in enumerate(keys)]
    path = f"{tmp_dir}/lookup"
    blocks = url_lookup.build_url_lookup(spark.createDataFrame([(x,) for x in lines], "cdx_record string"), path, 10)
    assert [r.n_records for r in blocks.orderBy("block").collect()] == [10] * 7
    rows = url_lookup.read_records(blocks, path).orderBy("block", "position").collect()
    wanted = sorted(lines, key=lambda x: (json.loads(x)["urlkey"] is None, (json.loads(x)["urlkey"] or "").encode(), json.loads(x)["timestamp"]))
    assert [r.cdx_record for r in rows] == wanted and [r.urlkey for r in rows] == [json.loads(x)["urlkey"] for x in wanted]
    hot = url_lookup.blocks_with(blocks, "com,hot)/").collect()
    assert sorted(b.block for b in hot) == [0, 1, 2]
    # With every other block spoilt, the lookup still works, so it reads none of them.
    for b in blocks.where(~F.col("block").isin([x.block for x in hot])).collect():
        with open(f"{path}/data/{b.filename}", "r+b") as file:
            file.seek(b.offset)
            file.write(b"x" * b.length)
    assert url_lookup.find_url(spark, path, "com,hot)/").count() == 25
    assert url_lookup.find_url(spark, path, "com,0)/").count() == 0




def test_rows_are_passed_on_by_their_unpacked_size():
    frames = list(packed._in_batches(({"n": i, "text": "a" * 1000} for i in range(95)), 10_000))
    assert [len(f) for f in frames] == [10] * 9 + [5]
    assert [n for f in frames for n in f["n"]] == list(range(95))
