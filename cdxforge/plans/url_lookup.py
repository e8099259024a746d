"""An export sorted by URL key and cut into blocks, in which a page's records are found without a scan.

The lookup is a folder with ``data`` (compressed blocks laid end to end in files) and ``blocks``
(a table with each block's number, place, record count, first and last URL key).  Records are range-partitioned,
and their numbers follow from the size of each partition, so no task sees more than its own part.
"""

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdxforge.sources.packed import PackedWriter, read_packed
from cdxforge.sources.workspace import fresh_dir
from cdxforge.workers import ship_package

BLOCK_RECORDS = 1000
# Blocks that one task writes.
TASK_BLOCKS = 100

BLOCKS_SCHEMA = "block long, first_urlkey string, last_urlkey string, n_records int, filename string, offset long, length long"
RECORDS_SCHEMA = "block long, position int, urlkey string, cdx_record string"


def _order() -> list[Column]:
    return [F.asc_nulls_last(c) for c in ("urlkey", "timestamp", "digest")]


def numbered(records: DataFrame) -> DataFrame:
    """``cdx_record`` and ``urlkey`` of every record with its number from 0, by urlkey, timestamp and digest, NULL last."""
    spark = records.sparkSession
    fields = F.from_json("cdx_record", "urlkey string, timestamp string, digest string")
    keyed = records.select("cdx_record", fields.alias("f")).select("cdx_record", "f.*")
    path = fresh_dir(spark, "sorted-records")
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    keyed.repartitionByRange(*_order()).sortWithinPartitions(*_order()).select(
        "urlkey", "cdx_record", F.spark_partition_id().alias("part"), place.alias("place")
    ).write.parquet(path)
    stored = spark.read.parquet(path)
    # One row per partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return stored.join(F.broadcast(parts), "part").select("urlkey", "cdx_record", (F.col("first") + F.col("place")).alias("number"))


def _block_writer(root: str, size: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, keys, lines = None, [], []

        def close() -> pd.DataFrame:
            data = gzip.compress("\n".join(lines).encode(), mtime=0)
            name, offset = out.add(data)
            return pd.DataFrame([(block, keys[0], keys[-1], len(lines), name, offset, len(data))], columns=columns)

        columns = ["block", "first_urlkey", "last_urlkey", "n_records", "filename", "offset", "length"]
        with PackedWriter(root, ".gz") as out:
            for batch in batches:
                for number, key, line in zip(batch["number"], batch["urlkey"], batch["cdx_record"]):
                    if number // size != block and lines:
                        yield close()
                        keys, lines = [], []
                    block = number // size
                    keys.append(None if pd.isna(key) else key)
                    lines.append(line)
            if lines:
                yield close()

    return write


def build_url_lookup(records: DataFrame, path: str, block_records: int = BLOCK_RECORDS) -> DataFrame:
    """Write the lookup of an export's ``cdx_record`` lines to a new folder ``path`` and return its table of blocks.

    Every block but the last has ``block_records`` records.
    """
    spark = records.sparkSession
    ship_package(spark)
    group = F.floor(F.col("number") / (block_records * TASK_BLOCKS))
    sorted_blocks = numbered(records).repartition(group).sortWithinPartitions("number")
    blocks = sorted_blocks.mapInPandas(_block_writer(f"{path}/data", block_records), BLOCKS_SCHEMA)
    blocks.write.mode("errorifexists").parquet(f"{path}/blocks")
    return read_blocks(spark, path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """A lookup's table of blocks."""
    return spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")


def _unpack(place: dict, data: bytes) -> list[dict]:
    lines = gzip.decompress(data).decode().split("\n")
    return [{"block": place["block"], "position": i, "urlkey": None, "cdx_record": line} for i, line in enumerate(lines)]


def read_records(blocks: DataFrame, path: str) -> DataFrame:
    """Every record of ``blocks``, rows of the lookup's table, with its place and URL key."""
    rows = read_packed(blocks, f"{path}/data", _unpack, RECORDS_SCHEMA)
    return rows.withColumn("urlkey", F.from_json("cdx_record", "urlkey string")["urlkey"])


def blocks_with(blocks: DataFrame, urlkey: str) -> DataFrame:
    """The blocks that can hold ``urlkey``.  Records without a key come last, so they end no block's range."""
    return blocks.where((F.col("first_urlkey") <= urlkey) & F.coalesce(F.col("last_urlkey") >= urlkey, F.lit(True)))


def find_url(spark: SparkSession, path: str, urlkey: str) -> DataFrame:
    """The records of one URL key, from the blocks that can hold it alone."""
    return read_records(blocks_with(read_blocks(spark, path), urlkey), path).where(F.col("urlkey") == urlkey)


def url_blocks_sql(export_sql: str, block_records: int = BLOCK_RECORDS) -> str:
    """Reference SQL (DuckDB): the place of every record of an export given as SQL."""
    return f"""
WITH r AS (SELECT cdx_record, json_extract_string(cdx_record, '$.urlkey') AS urlkey, row_number() OVER (
             ORDER BY json_extract_string(cdx_record, '$.urlkey') NULLS LAST, json_extract_string(cdx_record, '$.timestamp') NULLS LAST,
                      json_extract_string(cdx_record, '$.digest') NULLS LAST) - 1 AS n FROM ({export_sql}))
SELECT n // {block_records} AS block, (n % {block_records})::INT AS position, urlkey, cdx_record FROM r
"""
