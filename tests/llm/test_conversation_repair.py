"""Conversation repairs against a search over all edits; all turns here are made up."""

import itertools
import random
import re

from cdxforge.llm import conversation_repair

FAULTS = ["", "", "", "truncated", "blank", "duplicate"]
PRICE = {"K": 0, "R": 3, "D": 4, "I": 3}


def _by_search(turns):
    """The least (cost, letters) over all edits with at most two insertions in a row."""
    options = []
    for initial, fault in turns:
        kept = [] if fault in ("blank", "duplicate") else [("K", initial), ("R", "u"), ("R", "a")]
        options.append([("D", ""), *kept])
    gaps = [[], ["u"], ["a"], ["u", "a"], ["a", "u"]]
    best = None
    for edits in itertools.product(*options):
        for inserted in itertools.product(gaps, repeat=len(turns) + 1):
            letters, roles, cost = "", "", 0
            for at, before in enumerate(inserted):
                letters, roles, cost = letters + "I" * len(before), roles + "".join(before), cost + 3 * len(before)
                if at < len(turns):
                    letter, role = edits[at]
                    letters, roles = letters + letter, roles + role
                    cost += PRICE[letter] + 3 * (letter != "D" and turns[at][1] == "truncated")
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, letters) < best):
                best = cost, letters
    return best


def test_the_cheapest_repair_with_the_first_letters_is_found():
    draw = random.Random(4)
    for size in (0, 1, 2, 3):
        for _ in range(60 if size else 1):
            turns = tuple((draw.choice("suax"), draw.choice(FAULTS)) for _ in range(size))
            assert conversation_repair.cheapest_edits(turns) == _by_search(turns), turns


def test_long_conversations_do_not_depend_on_the_size_of_blocks(monkeypatch):
    draw = random.Random(5)
    cases = [tuple((draw.choice("suuuaaax"), draw.choice(FAULTS)) for _ in range(draw.randrange(1, 60))) for _ in range(300)]
    whole = [conversation_repair.cheapest_edits(c) for c in cases]
    for block in (1, 2, 7):
        monkeypatch.setattr(conversation_repair, "BLOCK", block)
        conversation_repair.cheapest_edits.cache_clear()
        assert [conversation_repair.cheapest_edits(c) for c in cases] == whole
    conversation_repair.cheapest_edits.cache_clear()


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
        (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 8, "user", "And now?"), (2, None, "assistant", None),
        (3, 1, None, "Lost."), (3, None, None, None), (None, None, "assistant", "It is so"),
    ]
    data = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    found = {r.conv_id: r for r in conversation_repair.repair(data).collect()}
    assert [tuple(m) for m in found[1].messages] == [r[2:] for r in rows[:3]] and (found[1].audit, found[1].cost) == ("KKK", 0)
    two = found[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (2, 1, 1, 0, 2)
    assert (two.cost, two.audit) == (11, "DKDR")
    assert [tuple(m) for m in two.messages] == [("user", "Why?"), ("assistant", "And now?")]
    assert (found[3].gaps, found[3].cost, found[3].audit, found[3].messages) == (0, 8, "DD", [])
    assert (found[None].truncated, found[None].cost, found[None].audit) == (1, 4, "D")
    assert conversation_repair.repair(data.limit(0)).count() == 0
