"""Collocations: phrases of two to four words that occur together more often than their parts suggest.

Texts are cut where three neighbouring words have a certain hash, so that equal passages are cut
alike wherever they stand.  Neighbouring chunks share these three words.  Each distinct chunk is
stored once with its number of occurrences, and its phrases are counted that many times.  A phrase
of up to four words that ends in the shared words counts for the earlier chunk alone.

No phrase is more frequent than a part of it.  So words are counted first, then pairs of frequent
words, then longer phrases of frequent pairs.  What is frequent is looked up in a table of bits
of a fixed size.  It may let rare phrases through, which costs time but changes no count.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdxforge.llm.storage import map_arrow, marked_bits, stored
from cdxforge.llm.tokens import mix

LONGEST = 4
SHARED = LONGEST - 1
CHUNK_WORDS = 64  # on average
SLICE_BYTES = 1 << 18
BITS = 1 << 25
_BREAK = "\n"
_BREAKS = r"[ \t]*[.,;:!?\n\x0b\f\r][ \t.,;:!?\n\x0b\f\r]*"


class _Tokens:
    """The words and breaks of texts whose tokens are separated by single spaces."""

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(texts, " ")
        self.text = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False)))
        self.tokens = split.flatten()
        coded = self.tokens.dictionary_encode()
        self.words, self.code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        self.hash = pd.util.hash_array(self.words.to_numpy(zero_copy_only=False), categorize=False)[self.code]
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.text))
        self.place = np.arange(len(self.code)) - self.text[self.owner]


def _sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES``, or of one row where that is larger."""
    waiting, size = [], 0
    for batch in batches:
        rows = max(1, SLICE_BYTES * len(batch) // max(1, batch.nbytes))
        for at in range(0, len(batch), rows):
            waiting.append(batch.slice(at, rows))
            size += waiting[-1].nbytes
            if size >= SLICE_BYTES:
                yield pa.concat_batches(waiting)
                waiting, size = [], 0
                pa.default_memory_pool().release_unused()
    if waiting:
        yield pa.concat_batches(waiting)


def _joint(hashes: list[np.ndarray]) -> np.ndarray:
    """One hash of neighbouring tokens."""
    total = hashes[0]
    for h in hashes[1:]:
        total = mix(total) + h
    return mix(total)


def _chunker(words: int):
    """Cuts texts into chunks of about ``words`` words."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sized(batches):
            text = pc.ascii_lower(batch.column("text").fill_null(""))
            text = pc.replace_substring_regex(text, _BREAKS, f" {_BREAK} ")
            text = pc.ascii_trim(pc.replace_substring_regex(text, r"\t[ \t]*| [ \t]+", " "), f" {_BREAK}")
            filled = pc.not_equal(text, "")
            text, lang = text.filter(filled), batch.column("lang").filter(filled)
            if not len(text):
                continue
            t = _Tokens(text)
            key = _joint([t.hash[: len(t.hash) - 2], t.hash[1:-1], t.hash[2:]]) if len(t.hash) > 2 else t.hash[:0]
            cut = np.flatnonzero(key % np.uint64(words) == 0) + 2
            cut = cut[(t.place[cut] >= 2) & (cut + 1 < t.text[t.owner[cut] + 1])]
            # The first own token of each chunk, and the end of the chunk.
            first = np.union1d(t.text[:-1], cut + 1)
            end = np.append(first[1:], len(t.code))
            inner = t.place[first] > 0
            at = np.append(0, np.cumsum(pc.binary_length(t.tokens).to_numpy(zero_copy_only=False)))
            begin, owner = first - SHARED * inner, t.owner[first]
            _, offsets, data = text.buffers()
            base = int(np.frombuffer(offsets, np.int32)[text.offset])
            data = memoryview(data)
            low, high = at[begin] + begin - owner + base, at[end] + end - 1 - owner + base
            text = pa.array([data[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([lang.take(pa.array(owner)), pa.array(inner), text], ["lang", "inner", "chunk"])

    return chunks

def chunk_counts(docs: DataFrame) -> DataFrame:
    """Every distinct chunk of the texts: lang, whether it begins with words of the chunk before it, chunk and ``n``."""
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    return map_arrow(rows, _chunker(CHUNK_WORDS), "lang string, inner boolean, chunk string").groupBy("lang", "inner", "chunk").agg(F.count(F.lit(1)).alias("n"))


def _groups(columns: list[np.ndarray], weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the place of one row of each distinct combination, the total weight of each)."""
    key, size = columns[0], int(columns[0].max(initial=0)) + 1
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if size * width >= 1 << 63:
            values, key = np.unique(key, return_inverse=True)
            size = len(values)
        key, size = key * width + column, size * width
    _, place, group = np.unique(key, return_index=True, return_inverse=True)
    total = np.zeros(len(place), np.int64)
    np.add.at(total, group, weight)
    return place, total


def _counter(lengths: range, known: int, bits: bytes | None):
    """Counts phrases of ``lengths`` words all of whose phrases of ``known`` words are marked in ``bits``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = None if bits is None else np.frombuffer(bits.value, np.uint8)
        for batch in _sized(batches):
            t = _Tokens(batch.column("chunk"))
            langs = batch.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy().astype(np.int64)[t.owner]
            lang_hash = pd.util.hash_array(langs.dictionary.to_numpy(zero_copy_only=False), categorize=False)[lang]
            weight = batch.column("n").to_numpy()[t.owner]
            own = t.place >= SHARED * batch.column("inner").to_numpy(zero_copy_only=False)[t.owner]
            word = t.code != pc.index(t.words, _BREAK).as_py()
            usable = word
            if marked is not None:
                last = max(len(t.code) - known + 1, 0)
                slot = _joint([lang_hash[:last], *[t.hash[i : last + i] for i in range(known)]]) % np.uint64(8 * len(marked))
                usable = np.zeros(len(t.code), bool)
                usable[: len(slot)] = marked[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
            if 1 in lengths:
                place, total = _groups([lang], weight * (own & word))
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[place])), pa.array([""] * len(place)), pa.array(total)], ["lang", "phrase", "f"])
            for length in lengths:
                last = max(len(t.code) - length + 1, 0)
                good = own[length - 1 :][:last] & (t.owner[:last] == t.owner[length - 1 :][:last])
                for i in range(length):
                    good &= word[i : last + i]
                for i in range(length - known + 1):
                    good &= usable[i : last + i]
                at = np.flatnonzero(good)
                if len(at):
                    place, total = _groups([lang[at], *[t.code[at + i] for i in range(length)]], weight[at])
                    at = at[place]
                    words = [t.words.take(pa.array(t.code[at + i])) for i in range(length)]
                    phrase = pc.binary_join_element_wise(*words, " ") if length > 1 else words[0]
                    yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[at])), phrase, pa.array(total)], ["lang", "phrase", "f"])

    return count


def _marker(size: int):
    """The bit of each phrase in a table of ``size`` bits."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                t = _Tokens(batch.column("phrase"))
                known = len(t.code) // len(batch)
                lang = pd.util.hash_array(batch.column("lang").to_numpy(zero_copy_only=False), categorize=False)
                slot = _joint([lang, *[t.hash[i::known] for i in range(known)]]) % np.uint64(size)
                yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int64))], ["slot"])

    return slots

def _marks(phrases: DataFrame):
    """A broadcast table of ``BITS`` bits, in which phrases (of equally many words) are marked."""
    slots = map_arrow(phrases.select("lang", "phrase"), _marker(BITS), "slot long")
    return phrases.sparkSession.sparkContext.broadcast(marked_bits(slots, BITS))


def frequent_phrases(docs: DataFrame, least: int = 30) -> DataFrame:
    """lang, phrase (one to four words) and ``f``, its occurrences, of which there are ``least`` or more.

    The empty phrase stands for all words of a language.
    """
    chunks = stored(chunk_counts(docs), "phrase-chunks")

    def counted(lengths: range, known: int, bits) -> DataFrame:
        rows = map_arrow(chunks, _counter(lengths, known, bits), "lang string, phrase string, f long")
        return stored(rows.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("phrase") == "")), "phrases")

    words = counted(range(1, 2), 1, None)
    pairs = counted(range(2, 3), 1, _marks(words))
    longer = counted(range(3, LONGEST + 1), 2, _marks(pairs))
    return words.union(pairs).union(longer)


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, least: int = 30, keep: int = 2000, share: int = 80) -> DataFrame:
    """The ``keep`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words end at spaces and tabs, and no phrase goes over ``.,;:!?`` or a line's end; A-Z count as a-z.
    A phrase with ``a`` >= ``least`` occurrences is cut in two where that gives the lowest score,
    floor(2000000 * a / (l + r)), from the occurrences of both parts.  It is left out if a longer frequent
    phrase that holds it has ``share`` % of its occurrences or more.  Null texts have no words and a null lang
    is ``und``; repeated rows count each time.
    """
    known = frequent_phrases(docs, least)
    phrases = known.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.size("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000BD div (cast(l as decimal(20, 0)) + r)").alias("score")
    worst = cuts.select("lang", "phrase", score, "k", "a", "l", "r").groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    inside = phrases.where(F.size("words") > 2).select("lang", "f", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inside = inside.select("lang", "f", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    inside = inside.groupBy("lang", _part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("f").alias("longer"))
    kept = worst.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("cut.a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    totals = known.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")
