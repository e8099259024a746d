"""Intermediate tables and Python code that every executor can reach."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdxforge.sources.workspace import fresh_dir
from cdxforge.workers import ship_package

BROADCAST_ROWS = 500_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` for a function of this package, which the workers may have to receive first."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one Parquet table per name."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has few enough rows (of a few numbers each); else left to be shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def marked_bits(slots: DataFrame, size: int) -> bytes:
    """A table of ``size`` bits (a multiple of 32,768) in which every ``slot``, from 0 on, is set."""
    place = slots.select((slots["slot"].cast("long") + 1).alias("slot"))
    parts = place.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    table = np.zeros(size // 8, np.uint8)
    for row in parts.toLocalIterator():
        table[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return table.tobytes()
