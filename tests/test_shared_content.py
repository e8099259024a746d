"""Reports on content that several domains share, on made-up captures with expected results."""

from datetime import datetime

import pytest

from cdxforge import jobs
from cdxforge.plans import crawl_compare, reports
from cdxforge.sources import cdx_files
from cdxforge.sources.tables import read_capture_index_table

SHARED, OWN = "sha1:SHARED", "sha1:OWN"


@pytest.fixture(scope="module")
def captures(spark, sf001):
    """(domain, path, day, digest, crawl) of each capture; all succeeded and are HTML."""
    rows = [
        ("a.com", "/1", 1, SHARED, crawl_compare.NEWER_CRAWL),
        ("a.com", "/2", 2, SHARED, crawl_compare.NEWER_CRAWL),
        ("a.com", "/own", 1, OWN, crawl_compare.NEWER_CRAWL),
        ("b.com", "/", 9, SHARED, crawl_compare.NEWER_CRAWL),
        ("c.com", "/", 5, SHARED, crawl_compare.NEWER_CRAWL),
        ("c.com", "/none", 5, None, crawl_compare.NEWER_CRAWL),
        ("c.com", None, 5, OWN, crawl_compare.OLDER_CRAWL),
        *[("a.com", "/1", 1, SHARED, crawl) for crawl in crawl_compare.ALL_CRAWLS[:2]],
    ]
    schema = read_capture_index_table(spark, sf001).schema

    def capture(domain, path, day, digest, crawl):
        values = {
            "url": path and f"https://{domain}{path}", "url_host_registered_domain": domain, "content_digest": digest,
            "fetch_time": datetime(2025, 7, day), "fetch_status": 200, "content_mime_detected": "text/html", "crawl": crawl, "subset": "warc",
        }
        return tuple(values.get(name) for name in schema.names)

    return spark.createDataFrame([capture(*row) for row in rows], schema)


@pytest.fixture(scope="module")
def listed(spark):
    return spark.createDataFrame([("a.com",), ("A.com ",), ("b.com",), ("c.com",), ("never.com",)], "domain string")


def test_pages_lost_to_the_newest_domain(captures, listed):
    found = reports.pages_lost_to_dedup(reports.qualifying_matched(captures, listed))
    assert sorted(map(tuple, found.collect())) == [("a.com", 3, 2, 1, 1), ("b.com", 1, 1, 1, 0), ("c.com", 1, 1, 0, 1)]


def test_coverage_counts_crawls_side_by_side(captures, listed):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in crawl_compare.crawl_coverage(captures, listed).collect()}
    first, older, newer = crawl_compare.ALL_CRAWLS
    assert len(found) == 12
    assert [found["a.com", c] for c in (first, older, newer)] == [(1, 1, 1), (1, 1, 1), (3, 3, 1)]
    assert [found["c.com", c] for c in (first, older, newer)] == [(0, 0, 0), (1, 0, 0), (2, 2, 0)]
    assert found["never.com", newer] == (0, 0, 0)


@pytest.mark.parametrize("job", [jobs.latest_capture_per_url, jobs.latest_per_digest_within_domain, jobs.recrawl_changed_pages])
def test_only_the_export_columns_are_read(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "content_digest" in plan and "url_query" not in plan and "url_path" not in plan


def test_quarantine_counts_in_the_same_pass(spark, tmp_path):
    lines = spark.createDataFrame([("",), ("",), ("[1]",)], "line string")
    assert tuple(cdx_files.quarantine_cdx_lines(lines, str(tmp_path / "bad")).first()) == (3, 2, 1, 0, 0)
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "bad")).select("line", "n", "status").collect())) == [("", 2, "empty"), ("[1]", 1, "invalid")]
    assert tuple(cdx_files.quarantine_cdx_lines(lines.limit(0), str(tmp_path / "none")).first()) == (0, 0, 0, 0, 0)
