"""Exact Jaccard self-join of documents on word n-grams, and the groups its links form.

A size-aware join over sets of shingle hashes.  Two sets that are similar enough
must share elements among the first few of each in any common order, so only those
become keys:

* small sets write a key for every pair of elements in that prefix (fixed-size
  subsets, which almost no unrelated set shares);
* large sets, for which pairs would be too many, write one key per element, and
  the inverted lists of these keys are scanned.

``small_set_limit`` puts the boundary where writing the pairs costs as much as
scanning the lists.  Frequent shingles come last in the order, so passages that
many documents share rarely form lists.  Parity sketches discard most candidates
with a bound that cannot lose a link; the rest are compared element by element.
A sketch is too short for all elements of a very large set.  It then covers a sample
chosen by hash, with a margin that a similar pair exceeds once in 10**10 times.

No table of pairs is ever written.  A list only tells which of its sets hang together,
one row per set.  Sets that hang together form a family, whose members are compared in
square cells; a cell returns how many links each set has and one row to its group.

Equal sets are one node from the start, so any number of copies costs one set.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdxforge.llm.components import connected_components
from cdxforge.llm.storage import map_arrow, small_side, stored
from cdxforge.llm.tokens import mix, shingles, text_slices, words

SKETCH_BITS = 512
FREQUENT_SHINGLES = 1 << 16
LIST_SETS = 50_000  # longer lists are scanned in several tasks
CELL_SETS = 500  # a cell compares up to about this many sets with as many others
CELL_ELEMENTS = 1 << 21
_WHOLE_SKETCH = 1000  # sets up to this size have all their elements in the sketch
_SAMPLED_SKETCH = 350
_SETS = "doc_id long, text_hash long, n_shingles long, set_id long, keys array<long>, sketch binary, coarser binary"


def small_set_limit(percent: int, list_rows: int = 3) -> int:
    """Largest set whose element pairs cost no more than scanning ``list_rows`` rows per prefix element."""
    size = 1
    while _spare(size + 1, percent) + 2 <= 2 * list_rows:
        size += 1
    return size


def _spare(size, percent: int):
    """How many elements of a set of ``size`` a similar set may lack."""
    return size * (100 - percent) // 100


def _level(size: np.ndarray) -> np.ndarray:
    """The sketch of a set of ``size`` covers one element in 2 ** level."""
    return np.where(size <= _WHOLE_SKETCH, 0, np.ceil(np.log2(np.maximum(size, 1) / _SAMPLED_SKETCH))).astype(np.uint64)


def _coarser_level(size: np.ndarray, percent: int) -> np.ndarray:
    """The level of the largest set that can be similar to one of ``size``."""
    return _level(size * 100 // percent)


def _sketches(text: np.ndarray, value: np.ndarray, level: np.ndarray) -> np.ndarray:
    """One row of bits per text: the parity of how many covered elements fall on each."""
    covered = (value >> np.uint64(9)) & ((np.uint64(1) << level[text]) - np.uint64(1)) == 0
    bit = (value[covered] & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    bits = np.bincount(text[covered] * SKETCH_BITS + bit, minlength=len(level) * SKETCH_BITS)
    return np.packbits((bits & 1).astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def _unique_shingles(offsets, data, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash), each once, ordered by both."""
    text, value = shingles(words(offsets, data), width)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def _set_ids(text: np.ndarray, value: np.ndarray, count: np.ndarray) -> np.ndarray:
    ids = np.zeros(len(count), np.uint64)
    full = count > 0
    if full.any():
        ids[full] = np.add.reduceat(mix(value), np.searchsorted(text, np.flatnonzero(full)))
    return mix(ids + count.astype(np.uint64)).view(np.int64)


def _set_rows(width: int, percent: int, frequent: np.ndarray):
    """Arrow function: one row per document; keys and sketch only where a task first meets the set."""
    limit = small_set_limit(percent)

    def keys_of(text, value, count):
        hot = np.zeros(len(value), bool)
        if len(frequent):
            hot = frequent[np.minimum(np.searchsorted(frequent, value), len(frequent) - 1)] == value
        order = np.lexsort((value, hot, text))
        value = value[order]
        first = np.searchsorted(text, np.arange(len(count)))
        rank = np.arange(len(text)) - first[text]
        lone = (rank <= _spare(count, percent)[text]) & (100 * count >= percent * (limit + 1))[text]
        rows, keys = [text[lone]], [value[lone]]
        small = np.flatnonzero((count <= limit) & (count > 1))
        span = np.minimum(_spare(count[small], percent) + 2, count[small])
        for j in range(1, int(span.max(initial=0))):
            own = small[span > j]
            for i in range(j):
                rows.append(own)
                keys.append(mix(value[first[own] + i]) + value[first[own] + j])
        return np.concatenate(rows), np.concatenate(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for row, offsets, data in text_slices(batch.column("text")):
                n = len(offsets) - 1
                text, value = _unique_shingles(offsets, data, width)
                count = np.bincount(text, minlength=n)
                ids = _set_ids(text, value, count)
                fresh = np.array([c > 0 and i not in seen and not seen.add(i) for i, c in zip(ids.tolist(), count)], bool)
                rows, keys = keys_of(text, value, count)
                keep = fresh[rows]
                rows, keys = rows[keep], keys[keep]
                order = np.argsort(rows, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int32)
                level, next_level = _level(count), _coarser_level(count, percent)
                sketch = _sketches(text, value, level)
                both = fresh & (level != next_level)
                coarser = _sketches(text, value, next_level) if both.any() else sketch
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, n),
                        batch.column("text_hash").slice(row, n),
                        pa.array(count.astype(np.int64)),
                        pa.array(ids, mask=count == 0),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[order].view(np.int64))),
                        pa.array([s.tobytes() if f else None for s, f in zip(sketch, fresh)], pa.binary()),
                        pa.array([s.tobytes() if f else None for s, f in zip(coarser, both)], pa.binary()),
                    ],
                    names=["doc_id", "text_hash", "n_shingles", "set_id", "keys", "sketch", "coarser"],
                )

    return run


def _frequent_rows(width: int):
    """Arrow function: shingles that occur in three or more texts of a task's batch, with how many."""

    def run(batches):
        for batch in batches:
            found = [_unique_shingles(o, d, width)[1] for _, o, d in text_slices(batch.column("text"))]
            value, count = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
            often = count > 2
            yield pa.RecordBatch.from_arrays([pa.array(value[often].view(np.int64)), pa.array(count[often])], names=["value", "n"])

    return run


def frequent_shingles(docs: DataFrame, width: int, share: float = 0.05) -> np.ndarray:
    """Up to 65,536 of the commonest shingles in a share of the documents, sorted.

    They only decide in which order elements are looked at.  Any list gives the same links.
    """
    sample = docs.where(F.abs(F.xxhash64("doc_id") % 10_000) < int(share * 10_000)).select("text")
    counts = map_arrow(sample, _frequent_rows(width), "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "value").limit(FREQUENT_SHINGLES).select("value").collect()
    return np.sort(np.array([r.value for r in top], np.int64).view(np.uint64))


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (each node's group, named by its smallest node) after the groups of every a and b are one."""
    while True:
        a_group, b_group = label[a], label[b]
        apart = a_group != b_group
        if not apart.any():
            return label
        a, b, a_group, b_group = a[apart], b[apart], a_group[apart], b_group[apart]
        np.minimum.at(label, np.maximum(a_group, b_group), np.minimum(a_group, b_group))
        while (label[label] != label).any():
            label = label[label]


def _candidate_rows(percent: int):
    """Arrow function over rows sorted by list and set size: (a, b) that connect the sets whose sketches allow a link."""

    def groups(lists, node, size, sketch, coarser):
        label = np.arange(node.max() + 1)
        at, step = np.arange(len(lists)), 0
        starts = np.flatnonzero(np.append(True, lists[1:] != lists[:-1]))
        list_number = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(lists))))
        level, next_level = _level(size), _coarser_level(size, percent)
        while len(at):
            step += 1
            at = at[at + step < len(lists)]
            near = at + step
            at = at[(lists[at] == lists[near]) & (100 * size[at] >= percent * size[near])]
            for lo in range(0, len(at), 1 << 18):
                i = at[lo : lo + (1 << 18)]
                i = i[label[node[i]] != label[node[i + step]]]
                used = level[i + step]
                own = np.where((level[i] == used)[:, None], sketch[i], coarser[i])
                differ = np.bitwise_count(own ^ sketch[i + step]).sum(axis=1, dtype=np.int64)
                most = (100 - percent) * (size[i] + size[i + step]) / (100 + percent) / 2.0**used
                most += np.where(used > 0, 8 * np.sqrt(most) + 10, 1e-6)
                i = i[(differ <= most) | ((level[i] != used) & (next_level[i] != used))]
                label = _join_labels(label, node[i], node[i + step])
            if step & (step - 1) == 0:  # now and then, leave out lists that hang together already
                group = label[node]
                open_ = np.minimum.reduceat(group, starts) != np.maximum.reduceat(group, starts)
                at = at[open_[list_number[at]]]
        return label

    def run(batches):
        held: list[pa.RecordBatch] = []

        def complete(rows: pa.Table):
            if not rows.num_rows:
                return
            sketches = [pc.coalesce(rows.column(c), rows.column("sketch")) for c in ("sketch", "coarser")]
            sketches = [np.frombuffer(b"".join(c.to_pylist()), np.uint64).reshape(rows.num_rows, -1) for c in sketches]
            ids, node = np.unique(rows.column("set_id").to_numpy(), return_inverse=True)
            label = groups(rows.column("list").to_numpy(), node, rows.column("n_shingles").to_numpy(), *sketches)
            joined = label != np.arange(len(label))
            yield pa.RecordBatch.from_arrays([pa.array(ids[label[joined]]), pa.array(ids[joined])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("list").to_numpy()
            cut = int(np.searchsorted(lists, lists[-1]))  # the last list may go on in the next batch
            if cut or (held and held[-1].column("list")[-1].as_py() != lists[0]):
                yield from complete(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from complete(pa.Table.from_batches(held))

    return run


def _full_sets(width: int):
    """Arrow function: (set_id, all shingle hashes) of each text."""

    def run(batches):
        for batch in batches:
            for _, offsets, data in text_slices(batch.column("text")):
                text, value = _unique_shingles(offsets, data, width)
                count = np.bincount(text, minlength=len(offsets) - 1)
                ends = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(value.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(_set_ids(text, value, count)), sets], names=["set_id", "elements"])

    return run


def _common(owner: np.ndarray, element: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many elements each set of ``left`` shares with each of ``right``; ``owner`` numbers the set of each element."""
    _, column, count = np.unique(element, return_inverse=True, return_counts=True)
    shared = count > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    sets = len(left) + len(right)
    width = max(1, (1 << 22) // sets)
    out = np.zeros((len(left), len(right)), np.int64)
    for lo in range(0, int(shared.sum()), width):
        own = slice(*np.searchsorted(column, [lo, lo + width]))
        has = np.zeros((int(max(left.max(), right.max())) + 1, min(width, int(shared.sum()) - lo)), np.float32)
        has[owner[own], column[own] - lo] = 1
        out += (has[left] @ has[right].T).astype(np.int64)
    return out


def _compare(percent: int):
    """Arrow function for one cell: per set with links there, its group's smallest set and how many documents it links to."""

    def run(members: pa.Table) -> pa.Table:
        ids, docs, part = (members.column(c).to_numpy() for c in ("set_id", "n_docs", "part"))
        elements = members.column("elements").combine_chunks()
        size = pc.list_value_length(elements).to_numpy(zero_copy_only=False).astype(np.int64)
        one_part = members.column("i")[0] == members.column("j")[0]
        left = np.arange(len(ids)) if one_part else np.flatnonzero(part == part.min())
        right = left if one_part else np.flatnonzero(part != part.min())
        linked = np.zeros(len(ids), np.int64)
        label = np.arange(len(ids))
        if len(left) and len(right):
            common = _common(np.repeat(np.arange(len(ids)), size), elements.flatten().to_numpy(), left, right)
            similar = 100 * common >= percent * (size[left][:, None] + size[right] - common)
            if one_part:
                np.fill_diagonal(similar, False)
            else:
                linked[right] = docs[left] @ similar
            linked[left] = similar @ docs[right]
            a, b = np.nonzero(similar)
            label = _join_labels(label, left[a], right[b])
        rows = linked > 0
        return pa.table({"set_id": ids[rows], "leader": ids[label[rows]], "linked": linked[rows]})

    return run


def _links(docs: DataFrame, sets: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """(set_id, leader, linked): rows that connect every two similar sets, and add up to each set's linked documents."""
    # One shuffle by key serves the removal of repeats and the count; nothing but shared keys leaves it.
    keys = sets.select(F.explode("keys").alias("key"), "set_id").repartition("key").distinct()
    shared = keys.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    lists = _in_cells(shared.withColumn("parts", F.ceil(F.col("n") / LIST_SETS)))
    lists = lists.select("set_id", F.when(F.col("parts") == 1, F.col("key")).otherwise(F.xxhash64("key", "i", "j")).alias("list"))
    lists = lists.join(nodes.select("set_id", "n_shingles", "sketch", "coarser"), "set_id")
    lists = lists.repartition("list").sortWithinPartitions("list", "n_shingles")
    families = connected_components(map_arrow(lists, _candidate_rows(percent), "a long, b long"))

    members = families.withColumnRenamed("node", "set_id").join(nodes.select("set_id", "first_id", "n_docs", "n_shingles"), "set_id")
    members = stored(members, "members")
    readers = members.select(F.col("first_id").alias("reader")).distinct()
    texts = docs.select("doc_id", "text").join(small_side(readers), F.col("doc_id").eqNullSafe(F.col("reader")), "left_semi")
    full = map_arrow(texts.select("text"), _full_sets(width), "set_id long, elements array<long>")
    full = full.groupBy("set_id").agg(F.first("elements").alias("elements"))

    parts = F.ceil(F.greatest(F.count("*") / CELL_SETS, F.sum("n_shingles") / CELL_ELEMENTS)).alias("parts")
    members = members.join(members.groupBy("root").agg(parts), "root").select("root", "set_id", "n_docs", "parts")
    cells = _in_cells(members.join(full, "set_id")).select("root", "i", "j", "part", "set_id", "n_docs", "elements")
    return cells.groupBy("root", "i", "j").applyInArrow(_compare(percent), "set_id long, leader long, linked long")


def _in_cells(rows: DataFrame) -> DataFrame:
    """``rows`` dealt over their ``parts`` by set_id, once for each cell (i, j) of two parts that a row belongs to."""
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    return dealt.select("*", other).withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")})


def _groups(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One row per document with its set; the links; and each distinct set with the ``root`` of its group.

    ``first_row`` of a set names one of its documents by doc_id and text: the smallest id, if there is any.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    frequent = frequent_shingles(docs, width)
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    sets = stored(map_arrow(texts, _set_rows(width, percent, frequent), _SETS), "shingle-sets")
    nodes = sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"),
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first_row"),
        F.count("*").alias("n_docs"),
        F.first("n_shingles").alias("n_shingles"),
        F.max("sketch").alias("sketch"),
        F.max("coarser").alias("coarser"),
    )
    nodes = stored(nodes, "distinct-sets")
    links = stored(_links(docs, sets, nodes, width, percent), "links")
    roots = connected_components(links.select(F.col("set_id").alias("a"), F.col("leader").alias("b")))
    return sets, links, nodes.join(roots, nodes.set_id == roots.node, "left").withColumn("root", F.coalesce("root", "set_id"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links of Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id that links reach) and ``n_links`` (how many other rows it links to
    directly).  Texts without words, and null texts, link to nothing.  Repeated rows
    are copies of each other.  Rows without a doc_id take part; their component has
    the smallest id that is there, or null.  Other columns are ignored.
    ``percent`` must be over 50.
    """
    sets, links, grouped = _groups(docs, width, percent)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = links.groupBy("set_id").agg(F.sum("linked").alias("linked"))
    groups = grouped.select("set_id", "root", "n_docs").join(smallest, "root").join(linked, "set_id", "left")
    groups = groups.select(F.col("set_id").alias("node"), "component_id", (F.coalesce("linked", F.lit(0)) + F.col("n_docs") - 1).alias("n_links"))
    return sets.join(groups, sets.set_id == groups.node, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar documents: one with the smallest doc_id.

    Rows without words stay.  Only the text decides what is similar: different texts
    stay also where they share a doc_id or have none.
    """
    sets, _, groups = _groups(docs, width, percent)
    first = groups.groupBy("root").agg(F.min("first_row").alias("row")).select("row.doc_id", "row.text_hash", F.lit(True).alias("_once"))
    wordless = sets.where("set_id is null").select("doc_id", "text_hash", F.lit(False).alias("_once")).distinct()
    kept = first.unionByName(wordless).withColumnsRenamed({"doc_id": "_kept_id", "text_hash": "_kept_text"})
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_text"))
    out = rows.join(kept, F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text") == F.col("_kept_text")))
    copies = sets.where("set_id is not null").groupBy("doc_id", "text_hash").count().where("count > 1")
    if copies.limit(1).count():
        out = out.withColumn("_row", F.when(F.col("_once"), -1).otherwise(F.monotonically_increasing_id()))
        same = Window.partitionBy("_kept_id", "_kept_text", "_row").orderBy("_row")
        out = out.withColumn("_place", F.row_number().over(same)).where("_place = 1")
    return out.select("doc.*")
