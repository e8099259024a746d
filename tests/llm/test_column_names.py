"""Stages that return whole rows keep columns whose names they use themselves."""

from pyspark.sql import functions as F

from cdxforge.llm import mixing, ngram_join, sharding

NAMES = ["dropped", "_once", "_size", "_group", "_row", "_place", "_kept_id", "_kept_text", "_id", "_text", "_parcel", "_large", "_small", "doc", "rate", "tokens", "text_key", "root"]


def test_rows_stay_whole(spark):
    rows = [(1, "green cabbage is a plant"), (2, "green cabbage is a plant"), (2, "another text"), (None, None), (3, "")]
    docs = spark.createDataFrame([(*r, *[f"{n}-{i}" for n in NAMES]) for i, r in enumerate(rows)], ["doc_id", "text", *NAMES])
    whole = {tuple(r) for r in docs.collect()}
    labelled = docs.select("doc_id", "text", F.when(F.col("doc_id") == 1, "a").otherwise("b").alias("domain"))
    assert {tuple(r) for r in mixing.mixed(docs, labelled, {"a": 0.5, "b": 0.5}).collect()} <= whole
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns and len({tuple(r) for r in kept.collect()} & whole) == kept.count() == 4
    sharded = sharding.with_shard(docs, 2)
    assert sharded.columns == [*docs.columns, "shard"] and {tuple(r)[:-1] for r in sharded.collect()} == whole
