"""Incremental exports, repaired lists and page histories on made-up captures."""

import datetime as dt

from pyspark.sql import functions as F

from cdxforge.plans import incremental, list_repair, versions
from cdxforge.schemas import DOMAIN_LIST_SCHEMA, INDEX_SCHEMA
from cdxforge.sources.cdx_files import read_cdx_lines
from cdxforge.sources.domain_list import scan_domain_list
from tests.test_export_edge import _capture


def _index(spark, *captures):
    return spark.createDataFrame([_capture(n, *c[:4], **c[4]) for n, c in enumerate(captures)], INDEX_SCHEMA)


def _domains(spark, *entries):
    return spark.createDataFrame([(e,) for e in entries], DOMAIN_LIST_SCHEMA)


def test_a_second_run_gives_no_rows_and_leaves_the_first_alone(spark, tmp_dir):
    old = [("a.com", "https://a.com/1", 1, "sha1:A", {}), ("a.com", "https://a.com/2", 2, "sha1:B", {"content_mime_detected": "application/xhtml+xml"})]
    results, domains = f"{tmp_dir}/results", _domains(spark, "a.com")
    first = incremental.run_incremental_export(_index(spark, *old), domains, results)
    lines = sorted(r.line for r in read_cdx_lines(spark, first).collect())
    assert len(lines) == 2
    again = incremental.run_incremental_export(_index(spark, *old), domains, results)
    assert again != first and read_cdx_lines(spark, again).count() == 0
    new = ("a.com", "https://a.com/3", 3, "sha1:C", {})
    third = incremental.run_incremental_export(_index(spark, *old, new), domains, results)
    assert [('"sha1:C"' in r.line) for r in read_cdx_lines(spark, third).collect()] == [True]
    assert sorted(r.line for r in read_cdx_lines(spark, first).collect()) == lines
    assert incremental.past_exports(spark, results) == [first, again, third]


def test_exported_content_is_left_out_whatever_the_size_of_its_table(spark):
    index = _index(spark, *[("a.com", f"https://a.com/{n}", 1, f"sha1:{n % 7}", {}) for n in range(30)])
    digests = spark.createDataFrame([("sha1:1",), ("sha1:5",), ("other",)], "content_digest string")
    for limit in (0, 1 << 20):
        kept = incremental.without_exported(index, digests, limit).collect()
        assert sorted(r.content_digest for r in kept) == ["sha1:0", "sha1:2", "sha1:3", "sha1:4", "sha1:6"]


def test_only_json_objects_exclude_content(spark):
    lines = ['{"digest":"a"}', ' {"x":[1],"digest":"b\\u0063"} ', '{"digest":"d"', '{"digest":1}', '{"digest":null}', '["digest"]', "", '{"digest":"e"}{', '"digest"']
    found = incremental.exported_digests(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert sorted(r.content_digest for r in found.collect()) == ["a", "bc"]


def test_entries_find_the_longest_registered_domain(spark, tmp_dir):
    domains = ["a.co.uk", "b.com", "shop.b.com", "co.uk", "x.org:80"]
    index = _index(spark, *[(d, "https://x/", 1, "h", {}) for d in domains], (None, "http://1.2.3.4/", 1, "h", {}))
    wanted = {
        "https://shop.a.co.uk/x": "a.co.uk", "b.com...": "b.com", "http://new.shop.b.com?q#f": "shop.b.com", "b.com:8080/a.co.uk": "b.com",
        "nowhere.example": None, "x.org:80": "x.org:80", "y.x.org:80": None, ".": None, "deep." * 400 + "b.com": "b.com", "other.co.uk": "co.uk",
    }
    entries = [*wanted, " WWW.B.com... ", None, " "]
    repaired = list_repair.repair_domain_list(index, _domains(spark, *entries)).cache()
    assert {r.domain_norm: r.domain for r in repaired.collect()} == wanted
    assert repaired.where("domain_norm = 'b.com...'").first().n_entries == 2
    path = list_repair.write_repaired_list(repaired, f"{tmp_dir}/list")
    assert sorted(r.domain for r in scan_domain_list(spark, path).collect()) == ["a.co.uk", "b.com", "co.uk", "shop.b.com", "x.org:80"]


def test_returning_content_is_a_new_version_across_days(spark):
    def at(day, hour, digest, **over):
        time = dt.datetime(2025, 7, day, hour, tzinfo=dt.timezone.utc)
        return ("a.com", "https://a.com/", 1, digest, {"fetch_time": time, "crawl": f"crawl-{day % 2}"} | over)

    seen = [at(1, 1, "x"), at(1, 1, "x"), at(1, 9, "x"), at(2, 3, "x"), at(5, 1, "x"), at(5, 2, "y"), at(5, 2, "z"), at(6, 0, "z"), at(6, 1, "x"), at(9, 1, "x")]
    ignored = [at(3, 1, "q", fetch_status=404), at(3, 1, "q", subset="other"), ("a.com", "https://a.com/", None, "q", {})]
    found = versions.page_version_history(_index(spark, *ignored, *seen), _domains(spark, "a.com", "www.a.com"))
    days = [F.dayofmonth(F.to_utc_timestamp(c, "America/New_York")) for c in ("first_seen", "last_seen")]
    rows = found.select("version", "content_digest", *days, "n_fetches").orderBy("version").collect()
    assert [tuple(r) for r in rows] == [(1, "x", 1, 5, 4), (2, "y", 5, 5, 1), (3, "z", 5, 6, 2), (4, "x", 6, 9, 2)]
