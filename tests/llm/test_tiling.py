"""Greedy tiles against a plain search on small made-up word sequences, and their cost on repetitive ones."""

import random
import time

import numpy as np
import pyarrow as pa

from cdxforge.llm import decontamination as d


def _plain(text, item):
    """Words of the item covered: longest common unmarked run first, down to ``MIN_WORDS``; and the runs' lengths."""
    used_text, used_item, runs = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                k = 0
                while i + k < len(text) and j + k < len(item) and text[i + k] == item[j + k] and i + k not in used_text and j + k not in used_item:
                    k += 1
                best = max(best, (k, -i, -j))
        size, i, j = best[0], -best[1], -best[2]
        if size < d.MIN_WORDS:
            return runs
        runs.append((i, j, size))
        used_text.update(range(i, i + size))
        used_item.update(range(j, j + size))


def _tiles(text, item):
    def seeds(words):
        return np.array([hash(tuple(words[i : i + d.MIN_WORDS])) for i in range(len(words) - d.MIN_WORDS + 1)], np.int64)

    own, every = seeds(item), seeds(text)
    at = np.flatnonzero(np.isin(every, own))
    return d.tile(at, every[at], own)


def test_tiles_equal_a_plain_search():
    draw = random.Random(2)
    for letters in ("ab", "abcd", "abcdefghijkl"):
        for _ in range(120):
            item = [draw.choice(letters) for _ in range(draw.randrange(5, 25))]
            parts = [item[i : i + draw.randrange(4, 14)] for i in (draw.randrange(len(item)) for _ in range(4))]
            text = [w for p in parts for w in [*p, *draw.choices(letters, k=draw.randrange(3))]]
            if len(text) >= d.MIN_WORDS:
                assert sorted(_tiles(text, item)) == sorted(_plain(text, item)), (text, item)


def test_one_word_repeated_a_million_times():
    class Item:
        item_id, text = 7, "again " * 1600

    began = time.time()
    [(row, item, covered, tiles)] = d._matches(d._items([Item]), pa.array(["other", "again " * 1_000_000]), 0.6)
    assert (row, item, covered, tiles) == (1, 0, 1.0, 1) and time.time() - began < 30
