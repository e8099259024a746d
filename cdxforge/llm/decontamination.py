"""Find and remove documents that hold a benchmark's test items, in whole or in reordered parts.

Greedy string tiling: word runs that a document shares with an item are seeds;
the longest common run is marked first, then the next longest among unmarked
words, down to ``MIN_WORDS``.  What the tiles cover of the item decides, so an
item whose sentences were moved around is still found.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdxforge.llm.storage import map_arrow
from cdxforge.llm.tokens import PUNCTUATION, shingles, text_slices, words

MIN_WORDS = 5
COVERAGE = 0.6
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 20


class Items(NamedTuple):
    """Seeds of some test items, sorted by hash and by item, and each item's id and length in words."""

    seed: np.ndarray
    item: np.ndarray
    by_item: np.ndarray
    first: np.ndarray
    ids: np.ndarray
    length: np.ndarray
    maybe: np.ndarray


def _items(rows) -> Items:
    texts = pa.array([r.text for r in rows], pa.string())
    seeds, numbers, lengths = [], [], []
    for row, offsets, data in text_slices(texts):
        w = words(offsets, data, PUNCTUATION)
        count = np.diff(w.first)
        text, value = shingles(w, MIN_WORDS)
        full = count[text] >= MIN_WORDS
        text, value = text[full], value[full]
        seeds.append(value)
        numbers.append(text + row)
        lengths.append(count)
    seed, item = (np.concatenate(x or [np.empty(0, np.int64)]) for x in (seeds, numbers))
    order = np.argsort(seed, kind="stable")
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[(seed & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)] = True
    ids = np.array([-1 if r.item_id is None else r.item_id for r in rows], np.int64)
    return Items(seed[order], item[order], seed, np.searchsorted(item, np.arange(len(rows) + 1)), ids, np.concatenate(lengths or [np.empty(0, np.int64)]), maybe)


def _ranks(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``: a number per place that equal runs of so many codes share."""
    levels, size = [np.unique(codes, return_inverse=True)[1]], 1
    while 2 * size <= longest:
        last = levels[-1]
        pairs = np.full(len(codes), -1)
        pairs[: len(codes) - size] = last[:-size] * (last.max() + 1) + last[size:]
        levels.append(np.unique(pairs, return_inverse=True)[1])
        size *= 2
    return levels


def tile(text_place: np.ndarray, text_seed: np.ndarray, item_seed: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiles (text word, item word, words) of the runs of ``MIN_WORDS`` words that text and item share.

    ``text_seed`` are the hashes of such runs in the text that the item has too, with their places in order,
    ``item_seed`` those of the whole item.  The longest common run of unmarked words goes first; of equally
    long ones, the earliest.  Its length is found by bisection over hashes of whole runs, so that work
    and memory grow with text and item, not with how often their words repeat.
    """
    # Text and item in one line.  Where words are left out, codes that nothing else has take their place, but
    # never more than a run of MIN_WORDS words reaches over.
    left_out = np.minimum(np.diff(text_place, append=text_place[-1:] + MIN_WORDS) - 1, MIN_WORDS - 1)
    gaps = np.repeat(np.arange(1, len(text_place) + 1), left_out)
    _, seeds = np.unique(np.concatenate([text_seed, item_seed]), return_inverse=True)
    n, split = len(text_seed), len(text_seed) + len(gaps)
    codes = np.concatenate([np.insert(seeds[:n], gaps, -1), seeds[n:], np.full(MIN_WORDS - 1, -1)])
    words_at = np.concatenate([np.insert(text_place, gaps, -1), np.arange(len(item_seed)), np.full(MIN_WORDS - 1, -1)])
    ends = np.flatnonzero(codes < 0)
    codes[ends] = seeds.max(initial=0) + 1 + np.arange(len(ends))
    room = ends[np.searchsorted(ends, np.arange(len(codes)))] - np.arange(len(codes))
    levels = _ranks(codes, len(item_seed))

    def starts(run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of text and item at which a common, unmarked run of so many seeds begins, and the run's key at every place."""
        level = run.bit_length() - 1
        rank = levels[level]
        at = np.flatnonzero(room >= run)
        key = rank[at] * (rank.max() + 1) + rank[at + run - (1 << level)]
        cut = np.searchsorted(at, split)
        both = np.intersect1d(key[:cut], key[cut:])
        keys = np.full(len(codes), -1)
        keys[at] = key
        return at[:cut][np.isin(key[:cut], both)], at[cut:][np.isin(key[cut:], both)], keys

    tiles, most = [], len(item_seed)
    while most:
        low, high = 0, most
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(starts(middle)[0]) else (low, middle - 1)
        if not low:
            break
        in_text, in_item, keys = starts(low)
        waiting: dict[int, list[int]] = {}
        for at in in_item[::-1].tolist():
            waiting.setdefault(int(keys[at]), []).append(at)
        free_text, used = 0, np.zeros(len(codes), bool)
        size = low + MIN_WORDS - 1
        for at, key in zip(in_text.tolist(), keys[in_text].tolist()):
            places = waiting.get(key)
            if not places or at < free_text:
                continue
            while places and used[[places[-1], min(places[-1] + size, len(codes)) - 1]].any():
                places.pop()
            if places:
                other = places.pop()
                tiles.append((int(words_at[at]), int(words_at[other]), size))
                free_text = at + size
                for first in (at, other):
                    used[first : first + size] = True
                    # Runs that begin before the marked words have to end before them.
                    before = np.arange(max(0, first - len(item_seed) - MIN_WORDS), first)
                    room[before] = np.minimum(room[before], first - before - MIN_WORDS + 1)
                    room[first : first + size] = 0
        most = low - 1
    return tiles


def _matches(items: Items, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, int]]:
    """(row, item number, share of the item covered, tiles) for every item that a text holds."""
    for row, offsets, data in text_slices(texts):
        w = words(offsets, data, PUNCTUATION)
        text, value = shingles(w, MIN_WORDS)
        at = np.flatnonzero(items.maybe[(value & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)])
        at = at[np.isin(value[at], items.seed)]
        # Each seed once per text, however often it has it.
        once = at[np.lexsort((value[at], text[at]))]
        once = once[np.append(True, (np.diff(text[once]) != 0) | (value[once][1:] != value[once][:-1]))[: len(once)]]
        lo, hi = np.searchsorted(items.seed, value[once]), np.searchsorted(items.seed, value[once], "right")
        seed = np.repeat(lo - np.r_[0, np.cumsum(hi - lo)[:-1]], hi - lo) + np.arange((hi - lo).sum())
        pairs, held = np.unique(np.repeat(text[once], hi - lo) * len(items.ids) + items.item[seed], return_counts=True)
        length = items.length[pairs % len(items.ids)]
        for pair in pairs[np.minimum(held * MIN_WORDS, length) >= coverage * length].tolist():
            holder, item = divmod(pair, len(items.ids))
            own = items.by_item[items.first[item] : items.first[item + 1]]
            found = at[np.searchsorted(text[at], holder) : np.searchsorted(text[at], holder, "right")]
            found = found[np.isin(value[found], own)]
            tiles = tile(found, value[found], own)
            covered = sum(t[2] for t in tiles) / items.length[item]
            if covered >= coverage:
                yield holder + row, item, float(covered), len(tiles)


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in parts of about ``BLOCK_BYTES`` of text, each small enough to send to every task."""
    used = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    total = used.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for block in range(blocks):
        rows = used.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if rows:
            yield _items(rows)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row per document and test item that it holds: doc_id, item_id, coverage, n_tiles.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored.  Null and empty texts hold nothing.  Items of fewer than five words are
    not searched for.  Repeated rows are reported each.  A missing item_id shows as -1.
    """

    def search(items: Items):
        def run(batches):
            for batch in batches:
                found = list(_matches(items, batch.column("text"), coverage))
                rows, numbers, shares, tiles = (list(x) for x in zip(*found)) if found else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(rows, pa.int64())),
                        pa.array(items.ids[np.array(numbers, np.int64)]),
                        pa.array(shares, pa.float64()),
                        pa.array(tiles, pa.int64()),
                    ],
                    names=["doc_id", "item_id", "coverage", "n_tiles"],
                )

        return run

    schema = "doc_id long, item_id long, coverage double, n_tiles long"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    out = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark):
        out = out.unionByName(map_arrow(texts, search(items), schema))
    return out


def without_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs``, all columns, without the rows whose text holds a test item."""

    def clean(items: Items):
        def run(batches):
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[m[0] for m in _matches(items, batch.column("text"), coverage)]] = False
                yield batch.filter(pa.array(keep))

        return run

    for items in _blocks(benchmark):
        docs = map_arrow(docs, clean(items), docs.schema)
    return docs
