"""Find lines that repeat an earlier line of the corpus up to one edit.

Deletion neighbourhoods: two lines are one substitution apart if they agree after the
same character is deleted from both, and one insertion apart if one of them agrees
with the other after a deletion.  All variants of a line are hashed, and equal hashes
are joined.

Most lines have no near copy, so variants are written only where one is possible:
lines one edit apart have their first or their last half in common, and then the
edit is in the other half.

The variants of a long line would take time with the square of its length.  Two long
lines one edit apart agree before and behind one of 64 short windows, so there only
windows whose surroundings occur twice get variants.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdxforge.llm.storage import small_side, stored

MIN_CHARS = 10  # shorter lines repeat only exactly: one edit makes another word of them
LONG_CHARS = 4096
WINDOWS = 64


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line, chars) for all lines that are not empty."""
    lines = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("chars", F.length("line")).where("chars > 0")


def _half(chars):
    """Length of the shared half for lines of ``chars`` characters, the same for nearly all lengths one apart."""
    return F.floor(chars / 8).cast("int") * 4


def _half_keys():
    """Hashes of first and last half; at a step of ``_half`` also those that a line one shorter has.  Null for short lines."""
    line = F.col("line")

    def keys(half):
        end = F.col("chars") - half + 1
        return [
            F.struct(F.lit(True).alias("first"), half.alias("half"), F.xxhash64(F.lit(1), half, line.substr(F.lit(1), half)).alias("key")),
            F.struct(F.lit(False).alias("first"), half.alias("half"), F.xxhash64(F.lit(2), half, line.substr(end, half)).alias("key")),
        ]

    both = F.array(*keys(_half(F.col("chars"))))
    both = F.when(F.col("chars") % 8 == 0, F.concat(both, F.array(*keys(_half(F.col("chars") - 1))))).otherwise(both)
    return F.when(F.col("chars") >= MIN_CHARS, both)


def _before(line: Column, base: Column, window: Column) -> Column:
    """The text before a window; ``base`` is the length of the line, or up to 8 less."""
    return line.substr(F.lit(1), F.floor(base * window / WINDOWS).cast("int"))


def _behind(line: Column, base: Column, window: Column) -> Column:
    """The text behind a window, with the same length for all lines of one ``base``."""
    size = base - F.floor(base * (window + 1) / WINDOWS).cast("int")
    return line.substr(F.length(line) - size + 1, size)


def _within(line: Column, base: Column, window: Column) -> Column:
    start = F.floor(base * window / WINDOWS).cast("int")
    return line.substr(start + 1, F.length(line) - start - base + F.floor(base * (window + 1) / WINDOWS).cast("int"))


def _base(chars: Column) -> Column:
    return F.floor(chars / 8).cast("int") * 8


def _windows(texts: DataFrame) -> DataFrame:
    """(id, place, around, part) for the windows of long lines whose surroundings another line has too."""
    line, base, window = F.col("line"), F.col("base"), F.col("window")
    bases = F.array_distinct(F.array(_base(F.col("chars")), _base(F.col("chars") - 1)))
    cut = texts.where(F.col("chars") >= LONG_CHARS).select("id", "place", "line", F.explode(bases).alias("base"))
    cut = cut.select("*", F.explode(F.sequence(F.lit(0), F.lit(WINDOWS - 1))).alias("window"))
    around = F.xxhash64(base, window, _before(line, base, window), _behind(line, base, window))
    cut = stored(cut.select("id", "place", around.alias("around"), _within(line, base, window).alias("part")), "line-windows")
    shared = cut.groupBy("around").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    return cut.join(shared.select("around"), "around", "left_semi").select("id", "place", "around", "part")


def _one_edit_apart(line: Column, other: Column) -> Column:
    """Whether two lines are at most one edit apart, in time that grows with their length."""
    base = _base(F.least(F.length(line), F.length(other)))

    def only_there(window: Column) -> Column:
        same = (_before(line, base, window) == _before(other, base, window)) & (_behind(line, base, window) == _behind(other, base, window))
        return F.when(same, F.levenshtein(_within(line, base, window), _within(other, base, window), 1) >= 0).otherwise(False)

    long = F.exists(F.sequence(F.lit(0), F.lit(WINDOWS - 1)), only_there)
    near_size = F.abs(F.length(line) - F.length(other)) <= 1
    return near_size & F.when(F.length(line) > LONG_CHARS, long).otherwise(F.levenshtein(line, other, 1) >= 0)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line of ``docs`` (doc_id, text) that equals an earlier line up to one edit.

    Returns doc_id and line_no (from 0), and the earlier line as first_doc_id and
    first_line_no; piece_no and first_piece_no are 0, as lines are compared whole.
    Earlier means a smaller doc_id, or
    further up in the same document.  An edit inserts, deletes or replaces one
    character.  Lines under 10 characters must be equal, and empty ones are left alone.
    Null and empty texts have no lines.  Rows that share a doc_id count as one document;
    rows without one come first.
    """
    place = F.struct("doc_id", "line_no")
    lines = _lines(docs)
    occurrences = lines.select(F.xxhash64("line", "chars").alias("id"), place.alias("place"), _half_keys().alias("keys"))
    distinct = stored(occurrences.groupBy("id").agg(F.min("place").alias("place"), F.first("keys").alias("keys")), "distinct-lines")

    by_key = Window.partitionBy("key").orderBy("id")
    halves = distinct.select("id", F.inline("keys"))
    shared = halves.withColumn("other", F.coalesce(F.lag("id").over(by_key), F.lead("id").over(by_key))).where("other is not null")
    shared = stored(shared.groupBy("id").agg(F.max(F.when(F.col("first"), F.col("half"))).alias("head"), F.max(F.when(~F.col("first"), F.col("half"))).alias("tail"), F.min("half").alias("least")), "near-lines")
    ids = small_side(shared.select("id"))
    texts = lines.select(F.xxhash64("line", "chars").alias("id"), "line", "chars").join(ids, "id", "left_semi")
    texts = texts.groupBy("id").agg(F.first("line").alias("line"), F.first("chars").alias("chars"))
    texts = stored(texts.join(shared, "id").join(distinct.select("id", "place"), "id"), "near-line-texts")

    # Where the first half is shared the edit lies behind it, and the other way round.
    low = F.when(F.col("tail").isNull(), F.col("least") + 1).otherwise(F.lit(1))
    high = F.when(F.col("head").isNull(), F.col("chars") - F.col("least")).otherwise(F.col("chars"))
    spots = texts.where(F.col("chars") <= LONG_CHARS).select("id", "place", F.lit(0).cast("long").alias("around"), F.col("line").alias("part"), low.alias("low"), high.alias("high"))
    spots = spots.unionByName(_windows(texts).select("*", F.lit(1).alias("low"), F.length("part").alias("high")))
    part, size = F.col("part"), F.length("part")
    variants = spots.select("id", "place", "around", "part", F.explode(F.sequence("low", "high")).alias("cut"))
    without = F.concat(part.substr(F.lit(1), F.col("cut") - 1), part.substr(F.col("cut") + 1, size))
    variants = variants.select("id", "place", "cut", F.xxhash64(without, size - 1, "around").alias("variant"))

    replaced = variants.groupBy("variant", "cut").agg(F.min("place").alias("other"), F.collect_set("id").alias("ids"))
    replaced = replaced.where(F.size("ids") > 1).select(F.explode("ids").alias("id"), "other")
    shorter = variants.join(spots.select(F.xxhash64(part, size, "around").alias("variant"), F.col("id").alias("short_id"), F.col("place").alias("short")), "variant")
    # One join tells both lines of each other.
    both = F.array(F.struct("id", F.col("short").alias("other")), F.struct(F.col("short_id").alias("id"), F.col("place").alias("other")))
    pairs = replaced.unionByName(shorter.select(F.inline(both))).groupBy("id").agg(F.min("other").alias("other"))

    # Equal hashes are taken at their word only after the two lines were compared.
    earlier = texts.select(F.col("place").alias("other"), F.col("line").alias("other_line"))
    near = texts.join(pairs, "id").where("other < place").join(earlier, "other")
    near = near.where(_one_edit_apart(F.col("line"), F.col("other_line"))).select("id", "other")

    first = distinct.select("id", "place").join(near, "id", "left").select("id", F.coalesce("other", "place").alias("first"))
    out = lines.select(F.xxhash64("line", "chars").alias("id"), place.alias("place")).join(first, "id").where("first < place")
    return out.select(
        "place.*",
        F.lit(0).alias("piece_no"),
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"),
        F.lit(0).alias("first_piece_no"),
    )
