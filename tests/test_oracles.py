"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

import pytest

from cdxforge import jobs
from cdxforge.plans import export
from tests.conftest import duck_for
from tests.helpers import duck_rows, same_multiset, spark_rows


def test_multi_crawl_export_writes_and_reads_back(spark, sf001):
    got = spark_rows(jobs.multi_crawl_export(spark, sf001))
    same_multiset(got, duck_rows(duck_for(sf001), export.MULTI_CRAWL_EXPORT_SQL))


def test_export_writes_and_reads_back(spark, sf001):
    got = spark_rows(jobs.cdx_export(spark, sf001))
    want = duck_rows(duck_for(sf001), export.NEWEST_PER_DIGEST_EXPORT_SQL)
    same_multiset(got, want)
