"""The export on a hand-built index covering every filter, tie and escaping rule."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cdxforge.operators.matching import EmptyDomainListError, match_domains, normalize_domains
from cdxforge.plans.export import EmptyListError, cdx_export, kept_captures
from cdxforge.schemas import CDX_KEYS, DOMAIN_LIST_SCHEMA, INDEX_COLUMNS, INDEX_SCHEMA
from cdxforge.sources.index import MissingPartitionError

C, S = "CC-MAIN-2025-30", "warc"

# Made-up list entries: plain, www., padded upper case with a tab, a
# subdomain, a doubled www., a www-lookalike, blank and NULL.
LIST = ["a.com", "www.a.com", "  WWW.B.org\t", "shop.c.net", "www.www.d.com", "wwwe.com", "", None]


def _capture(n, domain, url, day, digest, **over):
    row = {c: None for c in INDEX_COLUMNS}
    row.update(
        url_surtkey=f"key{n:02d}",
        url=url,
        url_host_name=(url.split("/")[2] if url else None),
        url_host_registered_domain=domain,
        fetch_time=None if day is None else dt.datetime(2025, 7, day, 12, 0, 0, tzinfo=dt.timezone.utc),
        fetch_status=200,
        content_digest=digest,
        content_mime_type="text/html",
        content_mime_detected="text/html",
        content_charset="utf-8",
        content_languages="eng",
        warc_filename=f"file{n:02d}.warc.gz",
        warc_record_offset=100 * n,
        warc_record_length=10 + n,
        crawl=C,
        subset=S,
    )
    row.update(over)
    return tuple(row[c] for c in INDEX_COLUMNS)


# (n, domain, url, day, digest, overrides) -> kept?
CAPTURES = [
    (1, "a.com", "https://a.com/1", 1, "h1", {}, False),
    (2, "a.com", "https://a.com/1", 2, "h1", {}, False),
    (3, "b.org", "https://b.org/copy", 3, "h1", {}, True),
    (4, "c.net", "https://shop.c.net/x", 9, "h1", {}, False),
    (5, "a.com", "https://a.com/1", 4, "h2", {}, True),
    (6, "a.com", "https://a.com/1", 5, "h2", {"fetch_status": 404}, False),
    (7, "a.com", "https://blog.a.com/p", 1, "h3", {"content_mime_type": None}, True),
    (8, "a.com", "https://a.com/notime", None, "h3", {}, False),
    (9, "a.com", "https://a.com/x", 1, "h4", {"content_mime_detected": "application/xhtml+xml"}, False),
    (10, "a.com", "https://a.com/n", 1, None, {}, False),
    (11, "a.com", None, 1, "h5", {}, False),
    (12, "a.com", "https://a.com/old", 1, "h6", {"crawl": "CC-MAIN-2024-51"}, False),
    (13, "a.com", "https://a.com/sub", 1, "h7", {"subset": "other"}, False),
    (14, "a.com", "https://a.com/tie-b", 1, "h8", {}, False),
    (15, "a.com", "https://a.com/tie-a", 1, "h8", {}, True),
    (16, "a.com", 'https://a.com/q?x="y"\\z\t\u00e9/', 1, "h9", {}, True),
    (17, "a.com", "https://a.com/nofile", 1, "h10", {"warc_filename": None}, True),
    (18, "d.com", "https://d.com/", 1, "h11", {}, False),
    (19, "wwwe.com", "https://wwwe.com/", 1, "h12", {}, True),
]


@pytest.fixture
def edge(spark):
    index = spark.createDataFrame([_capture(*c[:5], **c[5]) for c in CAPTURES], INDEX_SCHEMA)
    domains = spark.createDataFrame([(d,) for d in LIST], DOMAIN_LIST_SCHEMA)
    return index, domains


def test_normalization(spark, edge):
    _, domains = edge
    got = sorted(r.domain_norm for r in normalize_domains(domains).collect())
    assert got == sorted(["a.com", "a.com", "b.org", "shop.c.net", "www.d.com", "wwwe.com"])


def test_kept_rows(spark, edge):
    index, domains = edge
    kept = {r.url_surtkey for r in kept_captures(index, domains).collect()}
    assert kept == {f"key{c[0]:02d}" for c in CAPTURES if c[6]}


@pytest.mark.parametrize("broadcast", [True, False])
def test_records_parse_and_follow_the_format(spark, edge, broadcast):
    index, domains = edge
    lines = [r.cdx_record for r in cdx_export(index, domains, broadcast=broadcast).collect()]
    assert len(lines) == sum(1 for c in CAPTURES if c[6])
    by_key = {}
    for line in lines:
        assert ": " not in line and ", " not in line.replace('", "', "")
        obj = json.loads(line)
        assert list(obj) == list(CDX_KEYS)
        by_key[obj["urlkey"]] = obj
    assert by_key["key07"]["mime"] == ""
    assert by_key["key17"]["filename"] is None
    assert by_key["key16"]["url"] == 'https://a.com/q?x="y"\\z\t\u00e9/'
    assert "\u00e9/" in [line for line in lines if "key16" in line][0]
    assert by_key["key03"]["timestamp"] == "20250703120000"
    assert by_key["key05"]["status"] == "200" and by_key["key05"]["offset"] == "500"


def test_one_line_per_digest(spark, sf001):
    from cdxforge.sources.tables import read_capture_index_table, read_domain_list_table

    lines = cdx_export(read_capture_index_table(spark, sf001), read_domain_list_table(spark, sf001))
    digests = [json.loads(r.cdx_record)["digest"] for r in lines.collect()]
    assert digests and len(digests) == len(set(digests))


def test_duplicated_list_and_repartitioned_index_change_nothing(spark, edge):
    index, domains = edge
    base = sorted(r.cdx_record for r in cdx_export(index, domains).collect())
    again = sorted(r.cdx_record for r in cdx_export(index.repartition(7), domains.unionAll(domains)).collect())
    assert base == again


def test_match_keeps_each_capture_once(spark, edge):
    index, domains = edge
    doubled = normalize_domains(domains.unionAll(domains))
    for broadcast in (True, False):
        matched = match_domains(index, doubled, broadcast=broadcast)
        assert matched.count() == index.where(F.col("url_host_registered_domain").isin("a.com", "b.org", "wwwe.com")).count()


def test_guards(spark, edge):
    index, domains = edge
    with pytest.raises(EmptyListError):
        cdx_export(index, domains.limit(0))
    blanks = spark.createDataFrame([("  ",), (None,), ("\t",)], DOMAIN_LIST_SCHEMA)
    with pytest.raises(EmptyDomainListError):
        cdx_export(index, blanks)
    with pytest.raises(MissingPartitionError):
        cdx_export(index, domains, crawl="CC-MAIN-2025-3")


def test_plan_is_pushed_down_and_limited_before_the_shuffle(spark, sf001):
    from cdxforge.sources.tables import read_capture_index_table, read_domain_list_table

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    records = cdx_export(read_capture_index_table(spark, sf001), read_domain_list_table(spark, sf001))
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(crawl), IsNotNull(subset)" in plan
    assert "EqualTo(fetch_status,200)" in plan and "EqualTo(content_mime_detected,text/html)" in plan
    assert plan.count("WindowGroupLimit") >= 2
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    columns = {c.split(":")[0] for c in read.split(",")}
    assert columns == {
        "url_surtkey", "url", "url_host_registered_domain", "fetch_time", "fetch_status", "content_digest",
        "content_mime_type", "content_mime_detected", "content_charset", "content_languages",
        "warc_filename", "warc_record_offset", "warc_record_length", "crawl", "subset",
    }


def test_short_list_reaches_the_parquet_reader(spark, sf001):
    from cdxforge.sources.tables import read_capture_index_table

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    # Made-up short list: one registered domain of the index and one unknown.
    short = spark.createDataFrame([("  WWW.Quinzedmart-Lavost.com ",), ("never-crawled.example",)], DOMAIN_LIST_SCHEMA)
    records = cdx_export(read_capture_index_table(spark, sf001), short)
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "In(url_host_registered_domain, [never-crawled.example,quinzedmart-lavost.com]" in plan
    assert records.count() > 0
