"""The export from storage: partitioned index folders and CSV list files."""

import os

import pytest

from cdxforge.plans.export import NEWEST_PER_DIGEST_EXPORT_SQL, export_from_storage
from cdxforge.sources.cdx_files import count_cdx_records, read_cdx_lines
from cdxforge.sources.index import MissingPartitionError
from cdxforge.sources.tables import read_capture_index_table, read_table
from tests.conftest import duck_for
from tests.helpers import duck_rows, same_multiset


def test_export_from_storage_matches_reference(spark, sf001, tmp_dir):
    root = os.path.join(tmp_dir, "index")
    read_capture_index_table(spark, sf001).write.partitionBy("crawl", "subset").parquet(root)
    lists = os.path.join(tmp_dir, "lists")
    read_table(spark, sf001, "domain_list").write.option("header", True).option("quote", '"').option(
        "escape", "\\"
    ).option("quoteAll", True).csv(lists)
    path = export_from_storage(spark, root, lists, os.path.join(tmp_dir, "results"))
    got = [(r.line,) for r in read_cdx_lines(spark, path).collect()]
    same_multiset(got, duck_rows(duck_for(sf001), NEWEST_PER_DIGEST_EXPORT_SQL))
    assert count_cdx_records(read_cdx_lines(spark, path)).first().n_lines == len(got)
    os.makedirs(os.path.join(root, "crawl=CC-MAIN-2025-33", "subset=warc"))
    with pytest.raises(MissingPartitionError):
        export_from_storage(spark, root, lists, os.path.join(tmp_dir, "r2"), crawl="CC-MAIN-2025-33")
