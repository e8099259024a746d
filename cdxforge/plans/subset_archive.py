"""Small archives of the records that an export names, copied out of the large archive files.

The tasks that read the ranges write the copies too, byte for byte, so that only the
places of records pass through Spark.  A new archive is ``data`` (copied records laid end to end,
each file a valid archive), ``index`` and ``left_out`` (ranges not copied, with the error of each).
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdxforge.plans.fetch import split_locators
from cdxforge.sources.packed import PackedWriter, read_packed
from cdxforge.sources.warc import CORRUPT, MAX_BATCH_ROWS, Archives, CorruptRecord, parse_warc_member
from cdxforge.sources.workspace import fresh_dir
from cdxforge.workers import ship_package

COPIED_SCHEMA = "source_filename string, source_offset long, length long, target_uri string, filename string, offset long, error string"


def _copier(source: str, target: str):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        columns = ["source_filename", "source_offset", "length", "target_uri", "filename", "offset", "error"]
        with Archives(source) as archives, PackedWriter(target, ".warc.gz") as out:
            for batch in batches:
                for name, offset, length in zip(batch["filename"], batch["offset"].tolist(), batch["length"].tolist()):
                    data, error = archives.read(name, offset, length)
                    uri = place = at = None
                    if data is not None:
                        try:
                            uri = parse_warc_member(data)[0]
                            place, at = out.add(data)
                        except CorruptRecord:
                            error = CORRUPT
                    rows.append((name, offset, length, uri, place, at, error))
                    if len(rows) >= MAX_BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=columns).astype({"offset": "Int64"})
                        rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns).astype({"offset": "Int64"})

    return copy


def build_subset_archive(lines: DataFrame, archive_root: str, out: str) -> DataFrame:
    """Copy every record that export ``lines`` name into new archives under ``out`` and return their index.

    Lines without a usable range are left out silently, as no range names them; a range named by
    several lines is copied once.
    """
    spark = lines.sparkSession
    ship_package(spark)
    ranges = split_locators(lines)[0].distinct().repartition("filename").sortWithinPartitions("filename", "offset", "length")
    path = fresh_dir(spark, "copied-ranges")
    ranges.mapInPandas(_copier(archive_root, f"{out}/data"), COPIED_SCHEMA).write.parquet(path)
    copied = spark.read.schema(COPIED_SCHEMA).parquet(path)
    copied.where("error is null").drop("error").write.mode("errorifexists").parquet(f"{out}/index")
    left_out = copied.where("error is not null").select("source_filename", "source_offset", "length", "error")
    left_out.write.mode("errorifexists").parquet(f"{out}/left_out")
    return spark.read.parquet(f"{out}/index")


def _with_record(place: dict, data: bytes) -> list[dict]:
    return [place | {"record": data}]


def read_subset_archive(index: DataFrame, out: str) -> DataFrame:
    """The index rows with each ``record``'s bytes, read from the new archives under ``out``."""
    schema = COPIED_SCHEMA.replace("error string", "record binary")
    return read_packed(index, f"{out}/data", _with_record, schema).select(*index.columns, F.col("record"))
