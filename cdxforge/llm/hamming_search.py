"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are cut into segments of 16 bits, each with an index of its own.  Two codes
whose distance is under ``segments * (radius + 1)`` agree to within ``radius`` bits in
some segment.  So the search probes every segment with radius 0, then 1, and so on;
each round proves one more band of distances complete, and a query is done once
its k nearest lie in proven bands.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdxforge.llm.storage import stored

SEGMENT_BITS = 16


def sign_codes(vectors: DataFrame, words: int) -> DataFrame:
    """(vec_id, w0, w1, …): one bit per component of ``embedding``, set where it is positive."""

    def word(n: int):
        bits = (F.shiftleft((F.coalesce(F.get("embedding", F.lit(64 * n + i)), F.lit(0.0)) > 0).cast("long"), i) for i in range(64))
        return reduce(lambda a, b: a.bitwiseOR(b), bits).alias(f"w{n}")

    return vectors.where("vec_id is not null and embedding is not null").select("vec_id", *(word(n) for n in range(words)))


def _segment(column: str, words: int, segment: int):
    return F.shiftrightunsigned(F.col(f"{column}{segment // 4}"), 16 * (segment % 4)).bitwiseAND(0xFFFF)


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` whose codes are nearest to each row of ``queries``.

    Both have vec_id and embedding.  Returns vec_id, neighbour_id, distance and rank
    (from 1); ties go to the smaller id, and a row is no neighbour of its own vec_id.
    Rows without id or embedding are ignored, repeated rows count once, and missing
    components count as not positive.  Fewer than ``k`` rows come back only if
    there are no more.
    """
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    words = max(1, -(-longest // 64))
    segments, code = 4 * words, [f"w{n}" for n in range(words)]
    # Equal codes are one entry that names its k + 1 smallest ids: enough for any answer.
    place = F.row_number().over(Window.partitionBy(*code).orderBy("vec_id"))
    ids = sign_codes(vectors, words).distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    entries = stored(ids.groupBy(*code).agg(F.collect_list("vec_id").alias("ids")), "codes")
    by_segment = entries.select(
        *code, F.size("ids").alias("n"), F.posexplode(F.array(*(_segment("w", words, s) for s in range(segments)))).alias("segment", "value")
    )
    by_segment = stored(by_segment, "segments")
    asked = stored(sign_codes(queries, words).select(*(F.col(c).alias(c.replace("w", "q")) for c in code)).distinct(), "queries")

    masks = vectors.sparkSession.range(1 << SEGMENT_BITS).select(F.bit_count("id").alias("flips"), F.col("id").alias("flip"))
    active, bands = asked, []
    own = [c.replace("w", "q") for c in code]
    for radius in range(SEGMENT_BITS + 1):
        probes = active.select(*own, F.posexplode(F.array(*(_segment("q", words, s) for s in range(segments)))).alias("segment", "part"))
        probes = probes.withColumn("flips", F.explode(F.sequence(F.lit(0), F.lit(radius)))).join(F.broadcast(masks), "flips").select(*own, "segment", F.col("part").bitwiseXOR(F.col("flip")).alias("value"))
        distance = sum(F.bit_count(F.col(w).bitwiseXOR(F.col(q))) for w, q in zip(code, own))
        # A band needs all flips up to the radius, since a near pair may agree fully in one segment.
        # A pair can meet in several segments; it counts in the first that is within the radius.
        apart = [F.bit_count(_segment("w", words, s).bitwiseXOR(_segment("q", words, s))) for s in range(segments)]
        first = reduce(lambda rest, s: F.when(apart[s] <= radius, s).otherwise(rest), reversed(range(segments)), F.lit(-1))
        last = radius == SEGMENT_BITS
        band = (distance >= segments * radius) & (F.lit(last) | (distance < segments * (radius + 1)))
        probes, index = probes.alias("p"), by_segment.alias("i")
        match = (F.col("p.segment") == F.col("i.segment")) & (F.col("p.value") == F.col("i.value"))
        found = index.join(probes, match & band & (first == F.col("i.segment")))
        bands.append(stored(found.select(*own, *code, "n", distance.alias("distance")), "band"))
        so_far = reduce(DataFrame.unionByName, bands).groupBy(*own).agg(F.sum("n").alias("n"))
        active = stored(asked.join(so_far.where(F.col("n") > k), own, "left_anti"), "active")
        if active.isEmpty():
            break

    found = reduce(DataFrame.unionByName, bands).join(entries, code).select(*own, "distance", F.explode("ids").alias("neighbour_id"))
    rows = sign_codes(queries, words).distinct().withColumnsRenamed(dict(zip(code, own))).join(found, own).where("vec_id <> neighbour_id")
    nearest = rows.groupBy("vec_id", "neighbour_id").agg(F.min("distance").cast("int").alias("distance"))
    rank = F.row_number().over(Window.partitionBy("vec_id").orderBy("distance", "neighbour_id"))
    return nearest.withColumn("rank", rank).where(F.col("rank") <= k)
