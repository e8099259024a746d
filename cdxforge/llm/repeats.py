"""Remove byte strings that already occurred earlier in the corpus, by sorting sampled suffixes.

Two suffixes need comparing only up to ``LENGTH`` bytes, so the full suffix array of
the corpus, which is many times its size, is never written.  As in induced sorting,
a sample of suffixes is sorted and decides about all others:

1. A suffix is sampled where a hash of its first ``SEED`` bytes is the smallest of
   all that start within one ``LENGTH``-byte string.  Equal strings so have their
   sample at the same place.  Each sampled suffix stands for the run of strings
   around it and becomes a tuple of seed hash, hash of the whole run, and place.
2. Spark's external sort orders the tuples.  A run that equals an earlier one is
   settled as a whole: its common prefix with its neighbour covers it.
3. Where neighbours agree in the seed only, because a repeated passage begins or ends
   there, the strings of these runs are sorted one by one, which settles the rest.

Both sorts spill to disk and need no more memory than a task has.  Runs that a task
meets more than once are settled before the shuffle, so no passage, however common,
gives the sort more than one tuple per Arrow batch.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdxforge.llm.storage import map_arrow, stored
from cdxforge.llm.tokens import mix, text_slices

LENGTH = 100
SEED = 32
_STRINGS = LENGTH - SEED + 1  # how many strings can share one sampled suffix
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.Generator(np.random.PCG64(77)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BLOCK = 1 << 18
_POWERS = np.cumprod(np.full(_BLOCK + 2 * LENGTH, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(_BLOCK + 2 * LENGTH, np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64)), np.uint64))
_PLACE_BITS = 7


def _prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any piece follows; one entry more than bytes."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _POWERS[: len(data)])])


def _piece(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _INVERSE[start] + (end - start).astype(np.uint64))


def _sampled(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``LENGTH`` bytes: its sample's place, and the seed's hash there."""
    sums = _prefix_hashes(data)
    at = np.arange(len(data) - SEED + 1)
    low = _piece(sums, at, at + SEED) & ~np.uint64((1 << _PLACE_BITS) - 1)
    # The low bits count how far right the smallest hash lies, so that the leftmost of equals wins.
    width = 1
    while width * 2 <= _STRINGS:
        low = np.minimum(low[:-width], low[width:] + np.uint64(width))
        width *= 2
    rest = _STRINGS - width
    if rest:
        low = np.minimum(low[:-rest], low[rest:] + np.uint64(rest))
    place = np.arange(len(low)) + (low & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    return place, low >> np.uint64(_PLACE_BITS)


def _runs(offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, first string, strings, seed hash, run hash) of each run; a run does not cross texts."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.cumsum(edge)  # equal at both ends of a string that lies in one text
    for lo in range(0, max(len(data) - LENGTH + 1, 0), _BLOCK):
        part = data[lo : lo + _BLOCK + LENGTH - 1]
        place, seed = _sampled(part)
        at = np.arange(len(place))
        inside = before[at + lo] == before[at + lo + LENGTH - 1]
        first = inside.copy()
        first[1:] &= (place[1:] != place[:-1]) | ~inside[:-1] | edge[lo + 1 : lo + len(place)]
        start = np.flatnonzero(first)
        if not len(start):
            continue
        members = np.add.reduceat(inside.astype(np.int64), start)
        whole = _piece(_prefix_hashes(part), start, start + members + LENGTH - 1)
        text = np.searchsorted(offsets, start + lo, "right") - 1
        yield text, start + lo - offsets[text], members, seed[start], whole


def _tuples(batches):
    """Arrow function: the sorted tuples' input.  ``settled`` runs equal an earlier one of the same batch."""
    for batch in batches:
        parts = [
            (text + row, start, members, seed, whole)
            for row, offsets, data in text_slices(batch.column("text"))
            for text, start, members, seed, whole in _runs(offsets, data)
        ]
        if not parts:
            continue
        text, start, members, seed, whole = (np.concatenate(x) for x in zip(*parts))
        ids = pa.Table.from_batches([batch.select(["id"])]).flatten()
        rank = np.empty(batch.num_rows, np.int64)
        rank[pc.sort_indices(ids, [(c, "ascending") for c in ids.column_names]).to_numpy()] = np.arange(batch.num_rows)
        order = np.lexsort((start, rank[text], whole, seed))
        again = np.zeros(len(order), bool)
        again[order[1:]] = (whole[order[1:]] == whole[order[:-1]]) & (seed[order[1:]] == seed[order[:-1]])
        # Settled runs need no comparison; an arbitrary key spreads them over the shuffle.
        seed = np.where(again, mix(whole + start.astype(np.uint64) + (text.astype(np.uint64) << np.uint64(32))), seed)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(seed.view(np.int64)),
                pa.array(np.where(again, 0, whole).astype(np.uint64).view(np.int64)),
                batch.column("id").take(pa.array(text)),
                pa.array((start << _PLACE_BITS + 1) | (members << 1) | again),
            ],
            names=["seed", "run", "id", "place"],
        )


def _strings(batches):
    """Arrow function over texts with undecided runs: the hash and place of each string in them."""
    for batch in batches:
        for i, places in enumerate(batch.column("open").to_pylist()):
            if not places:
                continue
            data = np.frombuffer(batch.column("text")[i].as_py().encode(), np.uint8)
            hashes, starts = [], []
            for place in places:
                start, members = place >> _PLACE_BITS + 1, (place >> 1) & ((1 << _PLACE_BITS) - 1)
                sums = _prefix_hashes(data[start : start + members + LENGTH - 1])
                at = np.arange(members)
                hashes.append(_piece(sums, at, at + LENGTH))
                starts.append(at + start)
            hashes, starts = np.concatenate(hashes).view(np.int64), np.concatenate(starts)
            rows = pa.array(np.full(len(starts), i))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), batch.column("id").take(rows), pa.array(starts)], names=["string", "id", "start"])


def _rest(length: int, starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Maximal covered spans, in order."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts, ends)):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, min(end, length)))
    return spans


def _apply(batches):
    """Arrow function: each text without what its settled runs and strings cover."""
    for batch in batches:
        out = []
        for text, runs, strings in zip(*(batch.column(c) for c in ("text", "settled", "starts"))):
            data = (text.as_py() or "").encode()
            runs = np.array(runs.as_py() or [], np.int64)
            strings = np.array(strings.as_py() or [], np.int64)
            starts = np.concatenate([runs >> _PLACE_BITS + 1, strings])
            ends = starts + LENGTH
            ends[: len(runs)] += ((runs >> 1) & ((1 << _PLACE_BITS) - 1)) - 1
            spans = _rest(len(data), starts.tolist(), ends.tolist())
            kept = b"".join(data[a:b] for a, b in zip([0, *(s[1] for s in spans)], [*(s[0] for s in spans), len(data)]))
            out.append((len(data), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest(), kept, [{"start": a, "end": b} for a, b in spans]))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary(), batch_spans]
        columns = [pa.array(x, t) for x, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "spans"])


batch_spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text every byte inside a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further left in the same
    one.  Strings are judged on the input.  Returns for every row of ``docs`` (doc_id,
    text): doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256,
    kept (the remaining bytes, which may cut a character) and spans.

    Null texts are empty; texts under 100 bytes stay whole.  A missing doc_id counts
    as larger than any other.  Rows that share a doc_id are ordered by a hash of their
    text; if that is equal too they are one document and do not shorten each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    unique = docs.agg(F.count("*") == F.count("doc_id")).first()[0] and not docs.groupBy("doc_id").count().where("count > 1").limit(1).count()
    key = F.col("doc_id") if unique else F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc"), F.xxhash64("text").alias("text"))
    texts = docs.withColumn("id", key)
    id_type = texts.schema["id"].dataType.simpleString()
    inputs = texts.where(F.octet_length("text") >= LENGTH).select("id", "text")

    tuples = map_arrow(inputs, _tuples, f"seed long, run long, id {id_type}, place long")
    by_seed = Window.partitionBy("seed").orderBy("run", "id", "place")
    # The largest run of a seed differs from the smallest where a passage begins or ends.
    all_of_seed = by_seed.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = F.col("place").bitwiseAND(1) == 1
    ordered = tuples.withColumn("before", F.lag("run").over(by_seed)).withColumn("next", F.lead("run").over(by_seed))
    ordered = ordered.withColumn("differs", F.first("run").over(all_of_seed) != F.last("run").over(all_of_seed))
    same = F.coalesce(F.col("before") == F.col("run"), F.lit(False))
    decided = ordered.select("id", "place", (known | same).alias("repeat"), "differs").where("repeat or differs")
    per_text = stored(
        decided.groupBy("id").agg(
            F.collect_list(F.when(F.col("repeat"), F.col("place"))).alias("settled"),
            F.collect_list(F.when(~F.col("repeat"), F.col("place"))).alias("open"),
        ),
        "runs",
    )

    # Both joins shuffle the texts in the same form, so Spark writes that shuffle once.
    texts = texts.select("id", "text")
    undecided = texts.join(per_text.select("id", "open").hint("shuffle_hash"), "id", "left")
    strings = map_arrow(undecided, _strings, f"string long, id {id_type}, start long")
    by_string = Window.partitionBy("string").orderBy("id", "start")
    later = strings.withColumn("earlier", F.lag("start").over(by_string)).where("earlier is not null")
    starts = later.groupBy("id").agg(F.collect_list("start").alias("starts"))
    covered = per_text.select("id", "settled").join(starts, "id", "left")
    joined = texts.join(covered.hint("shuffle_hash"), "id", "left")
    joined = joined.select((F.col("id") if unique else F.when(~F.col("id.no_id"), F.col("id.doc"))).alias("doc_id"), "text", "settled", "starts")
    return map_arrow(
        joined,
        _apply,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary, spans array<struct<start: long, end: long>>",
    )
