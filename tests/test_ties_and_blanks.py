"""Made-up tied captures and list entries with known results for the documented orders and white space."""

from cdxforge.operators import dedup
from cdxforge.plans import crawl_compare
from cdxforge.schemas import INDEX_SCHEMA
from tests.test_export_edge import _capture

SAME = {"url_surtkey": "key", "warc_filename": "file", "warc_record_offset": 7}


def _index(spark, *overrides):
    rows = [_capture(n, "a.com", "https://a.com/", 1, "h", **(SAME | over)) for n, over in enumerate(overrides)]
    return spark.createDataFrame(rows, INDEX_SCHEMA)


def test_captures_tied_to_the_end_follow_the_order_of_the_index(spark):
    fields = ["url_surtkey", "fetch_status", "content_mime_type", "content_mime_detected", "content_charset", "content_languages", "warc_record_length"]
    low, high = dict.fromkeys(fields, "a") | {"fetch_status": 200, "warc_record_length": 10}, dict.fromkeys(fields, "b") | {"fetch_status": 301, "warc_record_length": 20}
    for at, field in enumerate(fields):
        # Equal before the field, better in it, worse after it.
        first = {f: low[f] if i <= at else high[f] for i, f in enumerate(fields)}
        other = {f: low[f] if i < at or i > at else high[f] for i, f in enumerate(fields)}
        [kept] = dedup.latest_per_digest(_index(spark, other, first)).collect()
        assert {f: kept[f] for f in fields} == first, field


def test_captures_of_one_url_are_tied_by_digest_before_length(spark):
    index = _index(spark, {"content_digest": "d3", "warc_record_length": 1}, {"content_digest": "d2", "warc_record_length": 9}, {"content_digest": "d2", "warc_record_length": 8})
    [kept] = crawl_compare.latest_capture_per_url(index).collect()
    assert (kept.content_digest, kept.warc_record_length) == ("d2", 8)
