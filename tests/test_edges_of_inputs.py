"""Made-up rows with known results for line rules, locators, resumed exports and listings."""

import os

import pytest
from pyspark.sql import functions as F

from cdxforge.functions.domains import is_plain_host
from cdxforge.plans import batched, fetch, reports
from cdxforge.plans.export import cdx_export
from cdxforge.sources import cdx_files
from cdxforge.sources.listing import list_export_files
from cdxforge.sources.tables import read_capture_index_table, read_domain_list_table
from cdxforge.sources.workspace import arrow_uri

LINE = (
    '{"urlkey":"com,a)/","timestamp":"20250701000000","url":"http://a.com/","mime":"","mime-detected":"",'
    '"status":"200","digest":"sha1:A","length":"5","offset":"7","filename":"crawl-data/CC-MAIN-2025-30/x.warc.gz",'
    '"languages":"","encoding":""}'
)


def _lines(spark, *lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_nothing_may_follow_a_record_or_its_digits(spark):
    lines = _lines(spark, LINE, LINE + "\u2028", LINE.replace('"200"', '"200\\n"'), LINE + "x")
    valid = [r.v for r in lines.select(cdx_files.is_valid_cdx_line(F.col("line")).alias("v")).collect()]
    assert valid == [True, False, False, False]
    hosts = spark.createDataFrame([("a.com",), ("a.com\u2028",), ("a.com\u0085",)], "h string")
    assert [r.ok for r in hosts.select(is_plain_host(F.col("h")).alias("ok")).collect()] == [True, False, False]


def test_lines_with_nested_extras_still_name_a_range(spark):
    nested = LINE[:-1] + ',"extra":{"a":[1,{"b":null}]}}'
    bad = [nested + "]", nested + "}", nested + "," + nested, nested + " x", f"[{nested}]", nested.replace('"7"', "7"), ""]
    ranges, quarantined = fetch.split_locators(_lines(spark, nested, LINE, *bad))
    assert [tuple(r)[1:] for r in ranges.collect()] == [(7, 5), (7, 5)]
    assert sorted(r.line for r in quarantined.collect()) == sorted(bad)


def test_locators_are_found_in_any_crawl(spark, sf001):
    index = read_capture_index_table(spark, sf001).limit(1)
    values = {"content_digest": "sha1:A", "warc_filename": "crawl-data/CC-MAIN-2025-30/x.warc.gz", "crawl": "CC-MAIN-2024-51"}
    index = index.withColumns({k: F.lit(v) for k, v in values.items()}).withColumns({"warc_record_offset": F.lit(7), "warc_record_length": F.lit(5)})
    assert [r.found for r in fetch.check_export_locators(_lines(spark, LINE), index).collect()] == [True]


def test_an_export_does_not_differ_from_itself(spark, sf001):
    records = cdx_export(read_capture_index_table(spark, sf001), read_domain_list_table(spark, sf001))
    drift = reports.export_drift(records.select(F.col("cdx_record").alias("line")), records)
    assert {r.status for r in drift.select("status").distinct().collect()} == {"same"}


def test_a_batched_export_refuses_another_input(spark, sf001, tmp_dir):
    index, out = read_capture_index_table(spark, sf001), os.path.join(tmp_dir, "batches")
    one = spark.createDataFrame([("quinzedmart-lavost.com",)], "domain string")
    first = sorted(map(tuple, batched.run_batched_cdx_export(spark, index, one, out).collect()))
    assert first == sorted(map(tuple, batched.run_batched_cdx_export(spark, index, one, out).collect()))
    with pytest.raises(ValueError):
        batched.run_batched_cdx_export(spark, index, read_domain_list_table(spark, sf001), out)
    with pytest.raises(ValueError):
        batched.run_batched_cdx_export(spark, index, one, out, batch_size=7)


def test_listing_reaches_folders_with_hidden_names(spark, tmp_dir):
    for name in ("a.gz", "_run1/b.gz", "x/.old/_older/c.gz", "_run1/_SUCCESS", ".d.gz"):
        path = os.path.join(tmp_dir, "files", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("made-up content")
    assert sorted(r.name for r in list_export_files(spark, os.path.join(tmp_dir, "files")).collect()) == ["a.gz", "b.gz", "c.gz"]


def test_object_store_roots_keep_their_path():
    assert arrow_uri("s3a://bucket/archives") == arrow_uri("s3n://bucket/archives") == "s3://bucket/archives"
    assert arrow_uri("hdfs://host/archives") == "hdfs://host/archives"
