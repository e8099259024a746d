"""Collocations against a plain count of all phrases on small made-up texts."""

import random
import re
from collections import Counter

from cdxforge.llm import phrases


def _plain(rows, least, keep, share):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    known = {k: n for k, n in counts.items() if len(k[1]) > 1 and n >= least}
    found = {}
    for (lang, words), a in known.items():
        longer = [n for (other, w), n in known.items() if other == lang and len(w) > len(words) and any(w[i : i + len(words)] == words for i in range(len(w)))]
        if any(100 * n >= share * a for n in longer):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2000000 * a // (left + right), k, left, right) for k, (left, right) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, p.decode(), -a, left, right, totals[lang], -score)
        for lang, best in found.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:keep], 1)
    )


def test_phrases_and_scores_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", 3)
    monkeypatch.setattr(phrases, "BITS", 1 << 15)
    draw = random.Random(9)
    words = ["The", "new", "york", "Café", "ÉTÉ", "times", "of", "and", "x", "🙂", "it's"]
    ends = [" ", " ", " ", " ", "  ", "\t", " \t ", ". ", ", ", "\n", ";", "...", "!?"]
    rows = []
    for n in range(60):
        text = "".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randrange(80)))
        rows += [(draw.choice(["en", "fr", None]), text + " New York times" * (n % 3))] * draw.choice([1, 1, 4])
    rows += [("en", None), ("en", ""), ("fr", " .\t, "), ("de", "one"), ("en", "word " * 500), (None, "a b" * 40)]
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows], "lang string, text string, phrase string, n int")
    for least, keep, share in ((30, 2000, 80), (2, 40, 50)):
        found = phrases.collocations(docs, least, keep, share).collect()
        assert sorted(map(tuple, found)) == _plain(rows, least, keep, share)
    assert phrases.collocations(docs.limit(0)).count() == 0
