"""Every job that must refuse to run does so with a clear error."""

import os

import pytest

from cdxforge.plans.export import EmptyListError, multi_crawl_export
from cdxforge.plans.index_profile import PartitionNotRegisteredError, verify_partition
from cdxforge.sources.index import MissingPartitionError
from cdxforge.sources.tables import read_capture_index_table, read_domain_list_table, read_table


def test_verify_partition(spark, sf001):
    registry = read_table(spark, sf001, "crawl_partitions")
    assert verify_partition(registry).first().cnt >= 1
    with pytest.raises(PartitionNotRegisteredError):
        verify_partition(registry, "CC-MAIN-2025-30", "WARC")


def test_multi_crawl_export_guards(spark, sf001):
    index, domains = read_capture_index_table(spark, sf001), read_domain_list_table(spark, sf001)
    with pytest.raises(MissingPartitionError):
        multi_crawl_export(index, domains, ["CC-MAIN-2025-30", "CC-MAIN-2025-33"])
    with pytest.raises(EmptyListError):
        multi_crawl_export(index, domains.limit(0), ["CC-MAIN-2025-30"])
    one = sorted(r.cdx_record for r in multi_crawl_export(index, domains, ["CC-MAIN-2025-30"]).collect())
    from cdxforge.plans.export import cdx_export

    assert one == sorted(r.cdx_record for r in cdx_export(index, domains).collect())
