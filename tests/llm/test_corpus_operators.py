"""Corpus operators against brute force on small made-up documents, odd rows included."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cdxforge.llm import decontamination, hamming_search, language, line_dedup, mixing, ngram_join, private_data, repeats, sharding

SCHEMA = "doc_id long, text string, lang string, n long, root string, id string, shard string"


def _docs(spark, rows):
    """Documents whose extra columns have names that the operators use inside."""
    return spark.createDataFrame([(i, t, lang, 1, "r", "x", "s") for i, t, lang in rows], SCHEMA)


def _prose(seed, words, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    base = _prose(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    rows = [(1, base), (2, base), (3, near), (4, None), (5, ""), (6, " \n\t"), (7, "one two"), (8, "One TWO"), (9, _prose(2, 20_000, 9000))]
    rows += [(None, _prose(3, 50)), (10, "a b c"), (10, "a b c"), (11, "x" * 5000), (12, base[:300] + " middle " + base[300:])]
    return _docs(spark, [(i, t, None) for i, t in rows])


@pytest.fixture(scope="module")
def none(spark):
    return _docs(spark, [])


def test_similar_documents(odd, none):
    rows = ngram_join.similar_documents(odd, 4, 85).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows}
    assert len(rows) == odd.count()
    assert [found[i][1] for i in (1, 2, 3, 12)] == [1, 1, 1, 1]
    assert found[4] == (0, 4, 0) and found[5] == (0, 5, 0) and found[6] == (0, 6, 0)
    assert found[7] == (1, 7, 1) and found[8] == (1, 7, 1) and found[10][1:] == (10, 1)
    assert ngram_join.similar_documents(none).count() == 0
    kept = ngram_join.keep_one_of_each(odd, 4, 85)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 10, 11]


def test_unrelated_documents_stay_whatever_their_ids(spark):
    texts = [_prose(60 + i, 30, 10**6) for i in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, None), (None, None), (7, " "), (7, " ")]
    kept = ngram_join.keep_one_of_each(_docs(spark, [(i, t, None) for i, t in rows])).collect()
    expected = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, None), (None, None), (7, " "), (7, " ")]
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(expected, key=str)


def test_small_and_large_sets_agree_with_brute_force(spark):
    draw, texts = random.Random(5), []
    for size in (2, 4, 6, 7, 9, 14, 20, 33, 36, 40, 60):
        words = [f"v{draw.randrange(10**6)}" for _ in range(size)]
        texts += [" ".join(words), " ".join(words[1:]), " ".join([*words, "more"]), " ".join([*words[: size // 2], "other", *words[size // 2 + 1 :]])]
    sets = [{tuple(w[i : i + 2]) for i in range(len(w) - 1)} or {tuple(w)} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = ngram_join.similar_documents(_docs(spark, [(i, t, None) for i, t in enumerate(texts)]), 2, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_a_family_of_near_copies_over_several_cells_keeps_every_link(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "LIST_SETS", 5)
    monkeypatch.setattr(ngram_join, "CELL_SETS", 4)
    draw, base, texts = random.Random(8), [f"v{i}" for i in range(60)], []
    for n in range(24):
        words = list(base)
        for place in draw.sample(range(60), n % 4):
            words[place] = f"new{n}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 2]) for i in range(len(w) - 1)} for w in map(str.split, texts)]
    links = [sum(100 * len(a & b) >= 85 * len(a | b) for b in sets) - 1 for a in sets]
    found = ngram_join.similar_documents(_docs(spark, [(i, t, None) for i, t in enumerate(texts)]), 2, 85).collect()
    assert {r.doc_id: r.n_links for r in found} == dict(enumerate(links))
    assert {r.component_id for r in found if r.n_links} == {0}
    assert min(links) < max(links)


def test_repeated_strings(odd, none):
    rows = {}
    for r in repeats.without_repeats(odd).collect():
        rows.setdefault(r.doc_id, []).append(r)
    seen = set()
    for doc_id, text in sorted(((r.doc_id, r.text or "") for r in odd.where("doc_id is not null and doc_id <> 10").collect())):
        data, covered = text.encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                covered.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        kept = bytes(b for i, b in enumerate(data) if i not in covered)
        got = rows[doc_id][0]
        assert (got.n_bytes, got.n_removed, got.kept_sha256) == (len(data), len(covered), hashlib.sha256(kept).hexdigest())
        assert got.n_spans == sum(i - 1 not in covered for i in covered)
    assert len(rows[10]) == 2 and len(rows[None]) == 1
    assert repeats.without_repeats(none).count() == 0


def test_repeated_lines(spark, odd, none):
    lines = ["the quick brown fox", "the quick brown fix", "the quick brown foxy", "he quick brown fox", "the quick brawn fax", "short", "short", "shirt", "", ""]
    docs = _docs(spark, [(i, line, None) for i, line in enumerate(lines)])
    found = {r.doc_id: r.first_doc_id for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {1: 0, 2: 0, 3: 0, 6: 5}
    assert {r.doc_id for r in line_dedup.repeated_lines(odd).collect()} == {2}
    assert line_dedup.repeated_lines(none).count() == 0


def test_long_lines_repeat_up_to_one_edit_anywhere(spark):
    rows = []
    for group, size in enumerate((4096, 4103, 4104, 20_000)):
        line = _prose(80 + group, size // 3)[:size]
        near = [line[:at] + "é" + line[at + cut :] for at, cut in ((0, 0), (70, 1), (size // 2, 0), (size - 1, 1), (size, 0))]
        near.append(line[: size // 3] + line[size // 3 + 1 :])
        far = [f"é{line}é", line[:50] + "é" + line[50:-50] + "é" + line[-50:]]
        rows += [(100 * group + i, text) for i, text in enumerate([line, *near])]
        rows += [(100 * group + 50 + i, text[::-1]) for i, text in enumerate([line, *far])]
    found = {r.doc_id: r.first_doc_id for r in line_dedup.repeated_lines(_docs(spark, [(i, t, None) for i, t in rows])).collect()}
    assert found == {100 * group + i: 100 * group for group in range(4) for i in range(1, 7)}


def test_nearest_codes(spark):
    draw = random.Random(3)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(70)]) for i in range(60)]
    rows += [(60, rows[0][1]), (61, None), (None, rows[1][1]), (62, [0.5]), (5, rows[5][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = hamming_search.nearest_codes(vectors, vectors.where("vec_id in (0, 5)"), 7).orderBy("vec_id", "rank").collect()
    bits = {i: [x > 0 for x in v] + [False] * (70 - len(v)) for i, v in rows if v and i is not None}
    for query in (0, 5):
        near = sorted((sum(a != b for a, b in zip(bits[query], bits[i])), i) for i in bits if i != query)[:7]
        assert [(r.distance, r.neighbour_id) for r in found if r.vec_id == query] == near


def test_private_data(spark, odd):
    # All addresses and numbers are made up.
    text = "é mail a.b@c.de_x@y.zz, card 4111 1111 1111 1111 or 4111111111111112, host 10.0.0.256 10.0.0.1.2.3.4.5, +49 (30) 1234567. account DE89370400440532013000"
    long = "1" * 200_000 + "a" * 200_000 + " 1.2.3.4"
    docs = _docs(spark, [(1, text, None), (2, long, None)])
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in private_data.private_spans(docs).collect()}
    place = lambda kind, part: (kind, text.index(part), text.index(part) + len(part))
    assert set(found[1]) == {
        place("email", "a.b@c.de"), place("email", "_x@y.zz"), place("card", "4111 1111 1111 1111"), place("ip", "10.0.0.1"),
        place("ip", "2.3.4.5"), place("phone", "+49 (30) 1234567"), place("iban", "DE89370400440532013000"),
    }
    assert found[2] == [("ip", 400_001, 400_008)]
    assert {len(r.spans) for r in private_data.private_spans(odd).where("doc_id < 9").collect()} == {0}


def _parts_found(spark, kind, texts):
    rows = private_data.private_spans(_docs(spark, [(i, t, None) for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    return [[texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == kind] for r in rows]


def test_account_numbers_end_where_the_sentence_goes_on(spark):
    # Published example numbers in made-up sentences; XX is no country.
    german, british, other = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "XX96 1234 5678 9012 3"
    texts = [f"{german} Thanks", f"pay {german} NOW or never", f"{german} 25 euros", f"{german} {british} BOTH", f"{german.replace(' ', '')} A", f"{german}7", f"{other} Thanks"]
    assert _parts_found(spark, "iban", texts) == [[german], [german], [german], [german, british], [german.replace(" ", "")], [], [other]]


def test_every_number_of_a_list_has_the_words_before_it_as_context(spark):
    # Made-up numbers.
    texts = ["SSN 123-45-6789, 234-56-7890", "SSN 123-45-6789, 234-56-7890, 345-67-8901, 456-78-9012", "123-45-6789"]
    assert _parts_found(spark, "national_id", texts) == [["123-45-6789", "234-56-7890"], ["123-45-6789", "234-56-7890", "345-67-8901"], []]


def test_shards(odd, none):
    rows = sharding.numbered_shards(odd, 4).collect()
    assert len(rows) == odd.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in rows if r.doc_id in (1, 2)}) == 1
    assert sharding.with_shard(odd, 4).columns == [c for c in odd.columns if c != "shard"] + ["shard"]
    assert sharding.numbered_shards(none).count() == 0
    assert sorted(sharding.best_fit_decreasing([6, 5, 5, 4], 10)) == [0, 0, 1, 1]


def test_languages(spark, none):
    words = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["grün", "über", "straße"]}
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(words[k], k=12)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    model = language.train(_docs(spark, rows))
    tests = _docs(spark, [(1, "dolor lorem", None), (2, "über", None), (3, None, None), (4, "12 … 3", None), (5, "", None)])
    assert [r.lang_pred for r in language.identify(tests, model).orderBy("doc_id").collect()] == ["aa", "bb", "und", "und", "und"]
    assert [r.doc_id for r in language.with_known_language(tests, model).collect()] == [1, 2]
    assert language.identify(tests, language.train(none)).count() == 5


def test_decontamination(spark, odd, none):
    sentences = [_prose(40 + i, 9, 10**6) for i in range(4)]
    items = spark.createDataFrame([(1, ". ".join(sentences)), (2, None), (3, "too short")], "item_id long, text string")
    texts = [f"before {sentences[2]}, {sentences[0]}! and {sentences[3]} {sentences[1]}", f"only {sentences[0]}", "too short", None]
    docs = _docs(spark, [(i, t, None) for i, t in enumerate(texts)])
    assert [(r.doc_id, r.item_id, r.n_tiles) for r in decontamination.contaminated_documents(docs, items).collect()] == [(0, 1, 4)]
    clean = decontamination.without_contaminated(docs, items)
    assert clean.columns == docs.columns and [r.doc_id for r in clean.collect()] == [1, 2, 3]
    assert decontamination.contaminated_documents(odd, items.limit(0)).count() == 0
    assert decontamination.contaminated_documents(none, items).count() == 0


@pytest.fixture(scope="module")
def rude(spark):
    """Every fifth document holds made-up rude words; labels cover all."""
    draw, rows = random.Random(9), []
    vocabulary = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randrange(2, 8))) for _ in range(200)]
    for i in range(400):
        words = draw.choices(vocabulary, k=40)
        if i % 5 == 0:
            words[::10] = draw.choices(["zorkplug", "quixbert"], k=4)
        rows.append((i, " ".join(words), None))
    docs = _docs(spark, rows)
    return docs, docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))


def test_mixing(rude, odd, none):
    docs, labels = rude
    labelled = docs.join(labels, "doc_id").withColumn("domain", F.when(F.col("toxic") == 1, "toxic").otherwise("ordinary"))
    weights = {"ordinary": 0.95, "toxic": 0.05}
    rates = mixing.mixing_rates(docs, labelled.where("doc_id < 300"), weights)
    tokens = {bool(r[0]): r[1] for r in rates.groupBy(F.col("doc_id") % 5 == 0).agg(F.sum(F.col("tokens") * F.col("rate"))).collect()}
    assert abs(tokens[True] / sum(tokens.values()) - 0.05) < 0.02
    assert tokens[False] > 0.98 * 320 * 40
    kept = mixing.mixed(docs, labelled, weights)
    assert kept.columns == docs.columns and kept.where("doc_id % 5 <> 0").count() >= 316
    assert mixing.mixing_rates(odd, labelled, weights).count() == odd.count()
    assert mixing.mixed(odd, labelled.limit(0), weights).count() == odd.count()
    assert mixing.mixing_rates(none, labelled, weights).count() == 0
