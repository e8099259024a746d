"""Word and shingle hashes of whole Arrow string columns, computed with numpy.

Texts are handled in slices of about 1 MiB so that the arrays stay in cache and
memory does not depend on the batch size.  A longer text is a slice of its own;
only one-byte masks are kept for all of it, hashes are computed block by block.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096
_RNG = np.random.Generator(np.random.PCG64(20240607))
_SPACES = [0x20, *range(0x09, 0x0E)]
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[0x41:0x5B] = _BYTE[0x61:0x7B]  # A-Z count as a-z
_POWER = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))


class Separators(NamedTuple):
    """Which bytes end a word, and the value of each other byte in a word's hash."""

    mask: np.ndarray
    value: np.ndarray


def _separators(codes) -> Separators:
    mask = np.isin(np.arange(256), list(codes))
    return Separators(mask, np.where(mask, np.uint64(0), _BYTE))


SPACES = _separators(_SPACES)
PUNCTUATION = _separators(c for c in range(128) if not chr(c).isalnum())


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, byte offsets of its texts, UTF-8 bytes) of each slice; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, at, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(at, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    bytes_ = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, row + SLICE_ROWS, len(texts))
        yield row, offsets[row : end + 1] - offsets[row], bytes_[offsets[row] : offsets[end]]
        row = end


class Words(NamedTuple):
    """The words of a slice in order, and where each text's words begin (one entry more than texts)."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def words(offsets: np.ndarray, data: np.ndarray, separators: Separators = SPACES) -> Words:
    """Words end at space, tab, line feed, vertical tab, form feed and carriage return.

    With ``PUNCTUATION``, every ASCII character but letters and digits ends them.
    """
    space = separators.mask[data]
    begin, stop = ~space, ~space
    begin[1:] &= space[:-1]
    stop[:-1] &= space[1:]
    edge = offsets[:-1][np.diff(offsets) > 0]
    begin[edge] = ~space[edge]
    edge = offsets[1:][np.diff(offsets) > 0] - 1
    stop[edge] = ~space[edge]
    start, end = np.flatnonzero(begin), np.flatnonzero(stop) + 1
    return Words(_word_hashes(data, start, end, separators.value), start, end, np.searchsorted(start, offsets))


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), np.uint64)
    lo = 0
    while lo < len(start):
        if end[lo] - start[lo] > SLICE_BYTES:
            word = data[start[lo] : end[lo]].tobytes().lower()
            out[lo] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            lo += 1
            continue
        hi = max(lo + 1, int(np.searchsorted(end, start[lo] + SLICE_BYTES, "right")))
        base, span = start[lo], int(end[hi - 1] - start[lo])
        at = start[lo:hi] - base
        place = np.arange(span) - np.repeat(at, np.diff(np.append(at, span)))
        out[lo:hi] = np.add.reduceat(value[data[base : base + span]] * _POWER[place & 0xFFFF], at)
        lo = hi
    return mix(out)


def shingles(w: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every run of ``width`` words; a text with fewer words is one run."""
    count = np.diff(w.first)
    weight = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    text = np.repeat(np.arange(len(count)), count)
    last = len(w.hash) - width + 1
    if last > 0:
        full = text[:last] == text[width - 1 :]
        total = sum(w.hash[i : last + i] * weight[i] for i in range(width))
        rows, hashes = [text[:last][full]], [total[full]]
    else:
        rows, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for size in range(1, width):
        few = np.flatnonzero(count == size)
        if len(few):
            rows.append(few)
            hashes.append(sum(w.hash[w.first[few] + i] * weight[i] for i in range(size)) + np.uint64(size))
    return np.concatenate(rows), mix(np.concatenate(hashes))
