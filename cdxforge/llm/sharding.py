"""Spread documents over shards of near-equal size without splitting groups of equal texts.

Best-fit decreasing: groups enter in order of size, each the fullest shard that
still has room.  Only a bounded number of items is packed: groups that are large
for a shard enter one by one, all others as parcels, which a hash of the text fills.
"""

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdxforge.llm.storage import stored

PARCELS_PER_SHARD = 512
ROWS_PER_RUN = 200_000


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item.  An item larger than ``capacity`` has a bin of its own."""
    bins: list[tuple[int, int]] = []  # (room left, bin), in order
    placed = [0] * len(sizes)
    opened = 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(bins, (sizes[item], -1))
        if at < len(bins):
            room, number = bins.pop(at)
        else:
            room, number = max(capacity, sizes[item]), opened
            opened += 1
        insort(bins, (room - sizes[item], number))
        placed[item] = number
    return placed


def pack(sizes: list[int], shards: int) -> list[int]:
    """Best-fit decreasing into ``shards`` bins of the least capacity that holds everything.

    Items larger than an equal share get a bin of their own first.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    placed, left, first = [0] * len(sizes), sum(sizes), 0
    while first < len(order) and shards - first > 1 and sizes[order[first]] * (shards - first) > left:
        placed[order[first]] = first
        left -= sizes[order[first]]
        first += 1
    rest = order[first:]
    if not rest:
        return placed
    own, free = [sizes[i] for i in rest], shards - first
    low, high = max(own[0], -(-left // free)), max(own[0], -(-left // free)) * 2
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if max(best_fit_decreasing(own, middle)) < free else (middle + 1, high)
    for i, number in zip(rest, best_fit_decreasing(own, high)):
        placed[i] = first + number
    return placed


def _item_columns(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("_size", F.octet_length(text).cast("long") + 1).withColumn("_group", F.xxhash64(text))


def _plan(rows: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """(group, shard) of large groups and (parcel, shard); both have at most a few thousand rows a shard."""
    spark = rows.sparkSession
    parcels = shards * PARCELS_PER_SHARD
    groups = stored(rows.groupBy("_group").agg(F.sum("_size").alias("size")), "group-sizes")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = groups.where(F.col("size") * parcels >= total).collect()
    small = groups.where(F.col("size") * parcels < total)
    small = small.groupBy(F.pmod("_group", F.lit(parcels)).alias("parcel")).agg(F.sum("size").alias("size")).collect()
    placed = pack([r["size"] for r in [*large, *small]], shards) if large or small else []
    by_group = [(r["_group"], shard) for r, shard in zip(large, placed)]
    by_parcel = [(r["parcel"], shard) for r, shard in zip(small, placed[len(large) :])]
    return (
        spark.createDataFrame(by_group, "_group long, _large int"),
        spark.createDataFrame(by_parcel, "_parcel long, _small int"),
    )


def _assign(rows: DataFrame, plan: tuple[DataFrame, DataFrame], shards: int) -> DataFrame:
    large, small = plan
    rows = rows.withColumn("_parcel", F.pmod("_group", F.lit(shards * PARCELS_PER_SHARD)))
    rows = rows.join(F.broadcast(large), "_group", "left").join(F.broadcast(small), "_parcel", "left")
    return rows.withColumn("shard", F.coalesce("_large", "_small"))


def with_shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs``, all columns, with the ``shard`` (0 to ``shards`` - 1) of each row; texts are not shuffled.

    A null text has the size and the shard of an empty one.  Every row counts, repeated or not.
    An existing column ``shard`` is replaced.
    """
    docs = docs.drop("shard")
    plan = _plan(_item_columns(docs.select("text")), shards)
    rows = _item_columns(docs.select(F.struct("*").alias("doc"), "text"))
    return _assign(rows, plan, shards).select("doc.*", "shard")


def numbered_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus one.  ``slot`` numbers the rows of a
    shard from 0 without gaps.  Rows are numbered in runs of bounded length, so a
    group that holds a large part of the table is not numbered by one task.
    """
    crc = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    rows = stored(_item_columns(docs.select(F.col("doc_id").cast("long"), "text")).select("doc_id", "_size", "_group", crc), "sizes")
    runs = rows.count() // ROWS_PER_RUN + 16
    rows = _assign(rows, _plan(rows, shards), shards).withColumn("_run", F.pmod(F.xxhash64("doc_id", "_group"), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_run").count().withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("shard", "_run").orderBy("doc_id", "_group"))
    out = rows.withColumn("_place", place).join(starts.drop("count"), ["shard", "_run"])
    slot = (F.col("_start") + F.col("_place") - 1).cast("long").alias("slot")
    return out.select("doc_id", F.col("_size").alias("size"), "text_crc32", "shard", slot)
