"""Language identification by the nearest of several TF-IDF centroids per language.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and scaled
to length one.  Each language has a few centroids, clustered from a bounded sample
of its labelled texts, so that styles such as lists or prose get their own.  The
centroid with the largest cosine names the language.

A text of few different trigrams is far from every centroid.  So a text is rejected when it is
much further from its centroid than the language's own texts, whole or cut short, that have about
as many different trigrams.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdxforge.llm.storage import map_arrow, stored
from cdxforge.llm.tokens import text_slices

DIMENSIONS = 2048
SAMPLE_PER_LANGUAGE = 400
CENTROIDS = 3
CUTS = (20, 40, 80, 160, 320, 640, 1280, 2560, 5120)
# A text is too far when its cosine is under this share of what 99 % of comparable texts reach.
LEAST_SHARE = 0.5
LEAST_TEXTS = 30
UNDETERMINED = "und"
_LETTER = np.zeros(256, np.uint32)
_LETTER[0x61:0x7B] = _LETTER[0x41:0x5B] = np.arange(1, 27)
_LETTER[0x80:] = np.arange(27, 155)


class LanguageModel(NamedTuple):
    """Weights of the dimensions, unit centroids, the language of each, and the least cosine that it accepts from texts of each richness."""

    weight: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray


def _counts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Trigram counts, one row per text; every run without letters is one space."""
    code = _LETTER[data]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] > 0) | (code[:-1] > 0) | (text[1:] != text[:-1])
    code, text = code[keep], text[keep]
    if len(code) < 3:
        return np.zeros((len(offsets) - 1, DIMENSIONS), np.float32)
    gram = ((code[:-2] * np.uint32(155) + code[1:-1]) * np.uint32(155) + code[2:]) * np.uint32(2654435761)
    place = text[:-2] * DIMENSIONS + (gram >> np.uint32(32 - DIMENSIONS.bit_length() + 1)).astype(np.int64)
    place = place[text[:-2] == text[2:]]
    return np.bincount(place, minlength=(len(offsets) - 1) * DIMENSIONS).reshape(-1, DIMENSIONS).astype(np.float32)


def _texts_as_counts(texts: pa.Array):
    """Counts of at most 256 texts at a time, padded with spaces so that short texts have trigrams too."""
    for _, offsets, data in text_slices(texts):
        for lo in range(0, len(offsets) - 1, 256):
            some = offsets[lo : lo + 257]
            part = data[some[0] : some[-1]]
            ends = some - some[0]
            padded = np.insert(part, np.repeat(ends, 2)[1:-1], 0x20)
            yield _counts(ends + 2 * np.arange(len(ends)), padded)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


def _richness(counts: np.ndarray) -> np.ndarray:
    """How many different trigrams each text has, as a power of two."""
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(np.int64)


_RICHNESS = DIMENSIONS.bit_length()


def _clusters(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means from a farthest-first start."""
    centres = x[:1]
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        centres = np.vstack([_unit(x[nearest == c].mean(axis=0)) if (nearest == c).any() else centres[c] for c in range(len(centres))])
    return centres


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each ``lang``, chosen by a hash of doc_id.

    Rows without a language or text are left out.  Without any row, the model rejects everything.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    usable = labelled.where("lang is not null and text is not null")
    chosen = usable.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= per_language)
    texts = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi")
    texts = stored(texts.select("lang", "text"), "language-sample")

    def count(batches):
        for batch in batches:
            rows = [row.tobytes() for part in _texts_as_counts(batch.column("text")) for row in np.minimum(part, 65535).astype(np.uint16)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "counts"])

    rows = map_arrow(texts, count, "lang string, counts binary").collect()
    if not rows:
        return LanguageModel(np.ones(DIMENSIONS), np.zeros((1, DIMENSIONS)), [UNDETERMINED], np.full((1, _RICHNESS), 2.0))
    counts = np.stack([np.frombuffer(r.counts, np.uint16) for r in rows]).astype(np.float32)
    weight = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    x = _unit(np.log1p(counts) * weight)
    languages = np.array([r.lang for r in rows])
    centroids, names = [], []
    for language in sorted(set(languages.tolist())):
        own = x[languages == language]
        centres = _clusters(own, CENTROIDS)
        names += [language] * len(centres)
        centroids.append(centres)
    centroids = np.vstack(centroids).astype(np.float32)
    return LanguageModel(weight, centroids, names, _least_cosines(texts, weight, centroids, names))


def _least_cosines(texts: DataFrame, weight: np.ndarray, centroids: np.ndarray, names: list[str]) -> np.ndarray:
    """For each centroid and richness, the cosine under which a text is rejected; 0 where too few texts tell."""
    languages = np.array(names)

    def compare(batches):
        for batch in batches:
            own = np.array(batch.column("lang").to_pylist())[:, None] == languages
            for cut in (*CUTS, None):
                part = batch.column("text") if cut is None else pc.utf8_slice_codeunits(batch.column("text"), 0, cut)
                counts = np.vstack([np.empty((0, DIMENSIONS), np.float32), *_texts_as_counts(part)])
                cosine = np.where(own, _unit(np.log1p(counts) * weight) @ centroids.T, 0).max(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(_richness(counts)), pa.array(cosine.astype(float))], ["lang", "richness", "cosine"])

    near = F.percentile_approx("cosine", 0.01).alias("cosine")
    found = map_arrow(texts, compare, "lang string, richness long, cosine double").groupBy("lang", "richness").agg(near, F.count("*").alias("n"))
    least = np.zeros((len(names), _RICHNESS))
    for row in found.where(F.col("n") >= LEAST_TEXTS).collect():
        least[languages == row.lang, row.richness] = row.cosine * LEAST_SHARE
    # Richer texts than the sample has are held to what it shows.
    return np.maximum.accumulate(least, axis=1)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False))


def _nearest(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centroid number, cosine and acceptance of each text."""
    best, cosine, richness = [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0, np.int64)]
    for counts in _texts_as_counts(texts):
        richness.append(_richness(counts))
        near = _unit(np.log1p(counts) * model.weight) @ model.centroids.T
        best.append(near.argmax(axis=1))
        cosine.append(near.max(axis=1))
    best, cosine = np.concatenate(best), np.clip(np.concatenate(cosine), 0, 1).astype(float)
    return best, cosine, _has_letter(texts) & (cosine >= model.least[best, np.concatenate(richness)])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (cosine, 0 to 1) and accepted for every row of ``docs`` (doc_id, text).

    Texts that are null or hold no letter get ``und``, score 0 and accepted false.
    Others always get the nearest language; accepted tells whether it is near enough.
    """
    names = np.array([*model.languages, UNDETERMINED])

    def run(batches):
        for batch in batches:
            texts = batch.column("text")
            best, cosine, accepted = _nearest(model, texts)
            letters = _has_letter(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(names[np.where(letters, best, len(names) - 1)].tolist(), pa.string()),
                    pa.array(np.where(letters, cosine, 0.0)),
                    pa.array(accepted),
                ],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, lang_pred string, score double, accepted boolean")


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs``, all columns, without rows whose text no language accepts.

    Null texts and texts without a letter go too.
    """

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(_nearest(model, batch.column("text"))[2]))

    return map_arrow(docs, run, docs.schema)
