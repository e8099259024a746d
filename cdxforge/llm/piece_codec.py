"""Token ids of whole texts under a public SentencePiece BPE model, and texts from token ids.

``encode`` gives the ids that the sentencepiece library gives.  A text is cut into
words, each with the spaces before it, across which no piece reaches.  The distinct
words of a few megabytes of text lie in one flat array of symbols.  Every round finds
each word's best pair, the leftmost of equals, merges it in all words at once and
closes the gaps, until no pair is left.  Words of over ``LONG_WORD`` characters would
need as many rounds, so their pairs wait in a priority queue instead.

A model is read on Spark's driver and sent to the executors as a few arrays; their size
is that of its vocabulary.
"""

import codecs
import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdxforge.llm.storage import map_arrow

SPACE = "▁"
LONG_WORD = 96
SLICE_BYTES = 8 << 20
_NONE = np.iinfo(np.int64).max
_CHARACTERS = 0x110000


class Model(NamedTuple):
    """A vocabulary as arrays.  A symbol is a piece's id, or ``size`` plus the code of a character that is no piece."""

    size: int
    end: int
    symbol: np.ndarray  # of each character code
    pair: np.ndarray  # sorted: left symbol * (size + all characters) + right symbol
    merged: np.ndarray  # the symbol that each pair makes
    rank: np.ndarray  # 0 for the pairs to merge first; equal scores have equal ranks
    byte: np.ndarray  # the piece of each byte value
    surface: list[bytes]  # what each piece adds to a decoded text


def load(path: str) -> Model:
    """Read a BPE model file with byte fallback, no text normalization and no user-defined pieces."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    kind = sentencepiece_model_pb2.ModelProto.SentencePiece
    rules, types = proto.normalizer_spec, {p.type for p in proto.pieces}
    plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
    bpe = proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE and proto.trainer_spec.byte_fallback
    if not (bpe and plain) or types & {kind.USER_DEFINED, kind.UNUSED} or proto.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError(f"{path} is not a BPE model with byte fallback and plain text rules")
    size = len(proto.pieces)
    ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL}
    if any(SPACE in piece.lstrip(SPACE) for piece in ids):
        raise ValueError(f"{path} has pieces that reach over the end of a word")
    symbol = np.arange(size, size + _CHARACTERS)
    for piece, i in ids.items():
        if len(piece) == 1:
            symbol[ord(piece)] = i

    def part(text: str) -> int | None:
        return int(symbol[ord(text)]) if len(text) == 1 else ids.get(text)

    scores = np.array([p.score for p in proto.pieces], np.float32)
    order = np.unique(-scores, return_inverse=True)[1]
    pairs = {}
    for piece, i in ids.items():
        for at in range(1, len(piece)):
            left, right = part(piece[:at]), part(piece[at:])
            if left is not None and right is not None:
                pairs[left * (size + _CHARACTERS) + right] = i
    pair = np.array(sorted(pairs), np.int64)
    merged = np.array([pairs[p] for p in pair.tolist()], np.int64)
    byte, surface = np.zeros(256, np.int64), []
    for i, p in enumerate(proto.pieces):
        if p.type == kind.BYTE:
            byte[int(p.piece[3:5], 16)] = i
            surface.append(bytes([int(p.piece[3:5], 16)]))
        elif p.type == kind.CONTROL:
            surface.append(b"")
        else:
            surface.append((proto.trainer_spec.unk_surface if p.type == kind.UNKNOWN else p.piece.replace(SPACE, " ")).encode())
    return Model(size, proto.trainer_spec.eos_id, symbol, pair, merged, order[merged], byte, surface)


def _pairs(left: np.ndarray, right: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each pair of symbols (``_NONE`` if no piece) and what it makes."""
    key = left * (model.size + _CHARACTERS) + right
    at = np.minimum(np.searchsorted(model.pair, key), len(model.pair) - 1)
    return np.where(model.pair[at] == key, model.rank[at], _NONE), model.merged[at]


def _merge_long(symbols: list[int], pairs: dict[int, tuple[int, int]], size: int) -> list[int]:
    """The symbols left of one long word: the best pair first, the leftmost of equals."""
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    queue: list[tuple[int, int, int, int, int]] = []

    def offer(left: int, right: int) -> None:
        if left >= 0 and right < end:
            found = pairs.get(symbols[left] * (size + _CHARACTERS) + symbols[right])
            if found:
                heapq.heappush(queue, (found[0], left, symbols[left], symbols[right], found[1]))

    for i in range(end - 1):
        offer(i, i + 1)
    while queue:
        _, i, left, right, merged = heapq.heappop(queue)
        j = after[i]
        if symbols[i] != left or j == end or symbols[j] != right:
            continue
        symbols[i], symbols[j], after[i] = merged, -1, after[j]
        if after[j] < end:
            before[after[j]] = i
        offer(before[i], i)
        offer(i, after[i])
    return [s for s in symbols if s >= 0]


def _merge(symbols: np.ndarray, first: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """(symbols left of all words, how many each word has), for words that begin at ``first`` (with the end)."""
    count = np.diff(first)
    out, left = np.full(len(symbols), -1, np.int64), np.zeros(len(count), np.int64)

    def finish(words: np.ndarray, begin: np.ndarray, sizes: np.ndarray, values: np.ndarray) -> None:
        step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(first[words], sizes) + step] = values[np.repeat(begin, sizes) + step]
        left[words] = sizes

    long = np.flatnonzero(count > LONG_WORD)
    pairs = dict(zip(model.pair.tolist(), zip(model.rank.tolist(), model.merged.tolist()))) if len(long) else {}
    for word in long:
        rest = np.array(_merge_long(symbols[first[word] : first[word + 1]].tolist(), pairs, model.size))
        finish(np.array([word]), np.array([0]), np.array([len(rest)]), rest)
    word = np.flatnonzero(count <= LONG_WORD)
    symbols, sizes = symbols[np.repeat(count <= LONG_WORD, count)], count[word]
    rank, made = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int64)
    rank[:-1], made[:-1] = _pairs(symbols[:-1], symbols[1:], model) if len(symbols) > 1 else (rank[:-1], made[:-1])
    begin = np.cumsum(sizes) - sizes
    rank[begin + sizes - 1] = _NONE
    while len(word):
        place = np.where(rank == _NONE, _NONE, (rank << 32) | np.arange(len(rank)))
        best = np.minimum.reduceat(place, begin)
        over = best == _NONE
        if over.any():
            finish(word[over], begin[over], sizes[over], symbols)
        at = best[~over] & 0xFFFFFFFF
        if not len(at):
            break
        symbols[at] = made[at]
        keep = np.repeat(~over, sizes)
        keep[at + 1] = False
        ends = np.zeros(len(symbols), bool)
        ends[begin + sizes - 1] = True
        ends[at] |= ends[at + 1]
        place = np.cumsum(keep) - 1
        symbols, rank, made, ends, at = symbols[keep], rank[keep], made[keep], ends[keep], place[at]
        word, sizes = word[~over], sizes[~over] - 1
        begin = np.cumsum(sizes) - sizes
        near = np.concatenate([at, at[at > 0] - 1])
        near = near[near < len(symbols) - 1]
        rank[near], made[near] = _pairs(symbols[near], symbols[near + 1], model)
        rank[ends] = _NONE
    return out[out >= 0], left


def _word_ids(words: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all words, how many each word has)."""
    first = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False))])
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    symbols, left = _merge(model.symbol[codes], first, model)
    spelled = np.flatnonzero(symbols >= model.size)
    if not len(spelled):
        return symbols, left
    letters = [chr(s - model.size).encode() for s in symbols[spelled].tolist()]
    width = np.ones(len(symbols), np.int64)
    width[spelled] = [len(x) for x in letters]
    ids = np.repeat(symbols, width)
    ids[ids >= model.size] = model.byte[np.frombuffer(b"".join(letters), np.uint8)]
    return ids, np.add.reduceat(width, np.cumsum(left) - left)


def encode_texts(texts: pa.Array, model: Model) -> pa.ListArray:
    """The ids of each text with an end id; a null text counts as empty."""
    texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[: at[-1]] if data else np.empty(0, np.uint8)
    start = raw == 0x20
    start[1:] &= ~start[:-1]
    start[at[:-1][np.diff(at) > 0]] = True
    start[: at[0]] = False
    starts = np.append(np.flatnonzero(start), at[-1]).astype(np.int32)
    if len(starts) == 1:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32)), pa.array(np.full(len(texts), model.end, np.int32)))
    words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data).dictionary_encode()
    spaces = pc.replace_substring(words.dictionary, " ", SPACE)
    ids, count = _word_ids(spaces, model)
    ids, count = np.append(ids, model.end), np.append(count, 1)
    first = np.cumsum(count) - count
    ends = np.searchsorted(starts[:-1], at[1:])
    code = np.insert(words.indices.to_numpy(), ends, len(count) - 1)
    size = count[code]
    total = np.cumsum(size)
    flat = ids[np.repeat(first[code] - (total - size), size) + np.arange(total[-1])]
    offsets = np.concatenate([[0], total[ends + np.arange(len(texts))]])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat.astype(np.int32)))


codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


def decode_ids(ids: pa.ListArray, surface: pa.BinaryArray) -> pa.Array:
    """The text of each list of ids; a byte that belongs to no character becomes U+FFFD."""
    first = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)))
    pieces = surface.take(ids.flatten())
    ends = np.append(0, np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False)))[first]
    data = pieces.buffers()[2]
    raw = data.to_pybytes() if data else b""
    # The space that encoding puts before every text goes.
    return pa.array([raw[a + (raw[a : min(a + 1, b)] == b" ") : b].decode("utf-8", "each_byte") for a, b in zip(ends, ends[1:])], pa.string())


def _slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``SLICE_BYTES``, or one row where that is larger."""
    for batch in batches:
        rows = max(1, SLICE_BYTES * len(batch) // max(1, batch.column(column).nbytes))
        yield from (batch.slice(i, rows) for i in range(0, len(batch), rows))


def encode(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and ``ids`` of each row of ``docs``: its whole text's token ids and an end id.

    Null and empty texts give the end id alone; repeated rows stay, other columns are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), encode_texts(part.column("text"), sent.value)], ["doc_id", "ids"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model: Model) -> DataFrame:
    """doc_id, ``ids`` and the ``text`` that the ids stand for; null ids give an empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast(model.surface)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surface = pa.array(sent.value, pa.binary())
        for part in _slices(batches, "ids"):
            yield pa.RecordBatch.from_arrays([*part.columns, decode_ids(part.column("ids"), surface)], ["doc_id", "ids", "text"])

    return map_arrow(encoded.select("doc_id", "ids"), run, "doc_id long, ids array<int>, text string")
