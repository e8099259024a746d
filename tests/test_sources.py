"""Sources and sinks: CSV lists, the partitioned index, gzip exports and listings."""

import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cdxforge.schemas import INDEX_COLUMNS
from cdxforge.sources import cdx_files, domain_list, index, listing
from cdxforge.sources.tables import read_capture_index_table, read_table


def _write_csv(folder, name, values):
    def enc(v):
        return "" if v is None else '"' + v.replace("\\", "\\\\").replace('"', '\\"') + '"'

    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        f.write("domain\r\n" + "".join(enc(v) + "\r\n" for v in values))


def test_scan_domain_list_keeps_values_exactly(spark, tmp_dir):
    # Made-up list entries with padding, tabs, CRs, quotes and backslashes.
    first = ["a.com", "  WWW.B.org\t", "x.com\r", "", None, 'q"uote.com', "back\\slash.com", "c,omma.com"]
    second = ["shop.d.net", "xn--d1acufc.xn--p1ai", "bücher.de"]
    _write_csv(tmp_dir, "part-1.csv", first)
    _write_csv(tmp_dir, "part-2.csv", second)
    got = sorted(r.domain for r in domain_list.scan_domain_list(spark, tmp_dir).collect())
    assert got == sorted(v for v in first + second if v is not None)


def test_partitioned_index_scan_and_attach(spark, sf001, tmp_dir):
    root = os.path.join(tmp_dir, "index")
    table = read_capture_index_table(spark, sf001)
    table.write.partitionBy("crawl", "subset").parquet(root)
    scanned = index.scan_capture_index(spark, root)
    assert scanned.columns == list(INDEX_COLUMNS)
    assert scanned.count() == table.count()
    part = index.attach_crawl_partition(spark, root, "CC-MAIN-2025-30", "warc")
    want = table.where("crawl = 'CC-MAIN-2025-30' AND subset = 'warc'")
    assert sorted(map(tuple, part.collect())) == sorted(map(tuple, want.collect()))
    assert all("crawl=CC-MAIN-2025-30/subset=warc" in f for f in part.inputFiles())
    with pytest.raises(AnalysisException):
        index.attach_crawl_partition(spark, root, "CC-MAIN-2025-3", "warc").count()
    registry = read_table(spark, sf001, "crawl_partitions")
    row = index.register_crawl_partition(spark, root, registry, "CC-MAIN-2025-30", "warc").first()
    assert row.registered is True and row.n_captures == want.count()
    again = index.register_crawl_partition(spark, root, registry.unionAll(registry), "CC-MAIN-2025-30", "warc").first()
    assert again == row


def test_partition_without_files_raises(spark, sf001, tmp_dir):
    root = os.path.join(tmp_dir, "index")
    read_capture_index_table(spark, sf001).limit(5).write.partitionBy("crawl", "subset").parquet(root)
    os.makedirs(os.path.join(root, "crawl=EMPTY", "subset=warc"))
    registry = read_table(spark, sf001, "crawl_partitions")
    with pytest.raises((index.MissingPartitionError, AnalysisException)):
        index.register_crawl_partition(spark, root, registry, "EMPTY", "warc")


def test_gzip_export_round_trip_and_overwrite(spark, sf001, tmp_dir):
    lines = read_table(spark, sf001, "cdx_lines").select(F.col("line").alias("cdx_record"))
    path = cdx_files.write_cdx_jsonl_gz(lines, tmp_dir, "CC-MAIN-2025-30", max_records_per_file=100)
    assert path.endswith("/CC-MAIN-2025-30-cdx-json")
    parts = [f for f in os.listdir(path) if f.endswith(".gz")]
    assert len(parts) > 1
    assert all(gzip.open(os.path.join(path, f)).read() for f in parts)
    back = sorted(r.line for r in cdx_files.read_cdx_lines(spark, path).collect())
    assert back == sorted(r.cdx_record for r in lines.collect())
    with pytest.raises(AnalysisException):
        cdx_files.write_cdx_jsonl_gz(lines, tmp_dir, "CC-MAIN-2025-30")
    cdx_files.write_cdx_jsonl_gz(lines.limit(3), tmp_dir, "CC-MAIN-2025-30", overwrite=True)
    assert cdx_files.read_cdx_lines(spark, path).count() == 3
    counts = cdx_files.count_cdx_records(cdx_files.read_cdx_lines(spark, path)).first()
    assert counts.n_lines == 3


def test_count_cdx_records_counts_blank_lines(spark, tmp_dir):
    path = os.path.join(tmp_dir, "lines.gz")
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write('{"a":"1"}\n\n   \n\t\n{"b":"2"}\n')
    row = cdx_files.count_cdx_records(cdx_files.read_cdx_lines(spark, tmp_dir)).first()
    assert (row.n_lines, row.n_nonempty) == (5, 2)


def test_listing_skips_markers_and_reads_no_content(spark, tmp_dir):
    sub = os.path.join(tmp_dir, "export", "sub")
    os.makedirs(sub)
    with open(os.path.join(tmp_dir, "export", "a.gz"), "wb") as f:
        f.write(b"x" * 10)
    with open(os.path.join(sub, "b.gz"), "wb") as f:
        f.write(b"y" * 20)
    for name in ("empty.gz", "_SUCCESS", ".hidden"):
        with open(os.path.join(tmp_dir, "export", name), "wb") as f:
            f.write(b"" if name == "empty.gz" else b"z")
    rows = listing.list_export_files(spark, os.path.join(tmp_dir, "export")).collect()
    assert sorted((r.name, r.size) for r in rows) == [("a.gz", 10), ("b.gz", 20)]
    assert listing.list_export_files(spark, os.path.join(tmp_dir, "missing")).count() == 0
    plan = listing.list_export_files(spark, os.path.join(tmp_dir, "export"))._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_index_with_ntz_fetch_time_gives_the_same_cdx_text(spark, sf001, tmp_dir):
    from cdxforge.functions.cdx import project_cdx_fields
    from cdxforge.schemas import INDEX_SCHEMA

    source = read_capture_index_table(spark, sf001)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    ntz = source.withColumn("fetch_time", F.timestamp_add("MICROSECOND", F.unix_micros("fetch_time"), epoch))
    path = os.path.join(tmp_dir, "ntz")
    ntz.write.parquet(path)
    want = sorted(map(repr, project_cdx_fields(source).collect()))
    as_stored = spark.read.parquet(path)
    assert str(as_stored.schema["fetch_time"].dataType) == "TimestampNTZType()"
    assert sorted(map(repr, project_cdx_fields(as_stored).collect())) == want
    declared = spark.read.schema(INDEX_SCHEMA).parquet(path)
    assert sorted(map(repr, project_cdx_fields(declared).collect())) == want
