"""Turn raw documents into sharded training data, one stage after the other.

Every stage takes (spark, docs, tables): the documents its predecessor kept, and the
folder with the labels and benchmark tables.  ``run`` writes each stage's result to
the shared folder and reads it back as the next one's input.
"""

from pyspark.sql import DataFrame, SparkSession

from cdxforge.llm import decontamination, language, mixing, ngram_join, sharding
from cdxforge.llm.jobs import MIXING_WEIGHTS, toxicity_domains
from cdxforge.llm.storage import stored, table


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose text is near none of the languages in ``docs``."""
    return language.with_known_language(docs, language.train(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs."""
    return ngram_join.keep_one_of_each(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_contaminated(docs, table(spark, tables, "benchmark"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Thin out toxic text to its target share of all tokens."""
    return mixing.mixed(docs, toxicity_domains(docs, table(spark, tables, "labels")), MIXING_WEIGHTS)


def sharded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give every document one of 16 shards of near-equal size."""
    return sharding.with_shard(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontaminated),
    ("mixing", mixed_to_weights),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; returns the documents that are left, with their shards."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"stage-{name}")
    return docs
