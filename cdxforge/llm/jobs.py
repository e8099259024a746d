"""Corpus jobs over a folder of tables, each taking ``(spark, tables)``.

They read ``documents``, ``embeddings``, ``benchmark`` and ``labels``, apply one
operator with its production parameters to the whole table and return the result.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdxforge.llm import decontamination, hamming_search, language, line_dedup, mixing, ngram_join, phrases, piece_codec, private_data, repeats, sharding, toxicity
from cdxforge.llm.storage import small_side, table

MIXING_WEIGHTS = {"ordinary": 0.99, "toxic": 0.01}


def _fold(folds: int) -> Column:
    """A row's fold: a checksum of its doc_id, so that the same rows are held out everywhere."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)), F.lit(-1))


def _held_out(result: DataFrame, folds: int, fold: int) -> DataFrame:
    columns = [c for c in result.columns if c != "doc_id"]
    return result.select("doc_id", (_fold(folds) == fold).alias("held_out"), *columns)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest binary codes of every hundredth vector, among all vectors."""
    vectors = table(spark, tables, "embeddings")
    return hamming_search.nearest_codes(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occurred earlier."""
    return repeats.without_repeats(table(spark, tables, "documents")).drop("kept", "spans")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return ngram_join.similar_documents(table(spark, tables, "documents"), width=4, percent=85)


def toxicity_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text and domain (ordinary or toxic) of the labelled documents."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("toxic") == 0, "ordinary").alias("domain")
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).select("doc_id", domain)
    return docs.select("doc_id", "text").join(small_side(known), "doc_id")


def mixing_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's rate in a mixture with 1 % toxic tokens."""
    docs = table(spark, tables, "documents")
    return mixing.mixing_rates(docs, toxicity_domains(docs, table(spark, tables, "labels")), MIXING_WEIGHTS)


def private_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: counts per kind and the spans as kind:start:end."""
    found = private_data.private_spans(table(spark, tables, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*private_data.BASE))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in private_data.BASE]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line that repeats an earlier one up to one edit, with that line's place."""
    return line_dedup.repeated_lines(table(spark, tables, "documents"))


def shards(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen shards of near-equal bytes; equal texts share a shard."""
    out = sharding.numbered_shards(table(spark, tables, "documents"))
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels."""
    docs = table(spark, tables, "documents")
    model = toxicity.train(docs, table(spark, tables, "labels").where(_fold(3) != 1))
    return _held_out(toxicity.score(docs, model), 3, 1)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, and how much of each item."""
    return decontamination.contaminated_documents(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learned from three quarters of the documents."""
    docs = table(spark, tables, "documents")
    return _held_out(language.identify(docs, language.train(docs.where(_fold(4) != 2))), 4, 2)


def token_digests(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Each document's token count, and checksums of its token ids and of the text decoded from them.

    ``model`` is a SentencePiece model file, by default the 32k one in the folder that TOKENIZER_DIR names.
    """
    codec = piece_codec.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = piece_codec.decode(piece_codec.encode(table(spark, tables, "documents"), codec), codec)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 best phrases of two to four words in each language, with the counts behind their scores."""
    return phrases.collocations(table(spark, tables, "documents"))
