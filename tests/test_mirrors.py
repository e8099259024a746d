"""Groups of mirrored domains, on made-up captures."""

from cdxforge.plans import mirrors
from tests.test_incremental_and_history import _domains, _index


def test_chains_of_mirrors_form_one_group(spark):
    # Each domain shares half of its contents with the next; the last two share one of three.
    held = {"d.com": "12", "c.com": "23", "b.com": "34", "a.com": "45", "x.com": "678", "y.com": "890", "alone.com": "!"}
    everywhere = [(f"n{n}.com", f"https://n{n}.com/", 1, "sha1:park", {}) for n in range(50)]
    rows = [(d, f"https://{d}/{c}", 1, f"sha1:{c}", {}) for d, own in held.items() for c in own * 2]
    got = mirrors.group_mirror_domains(_index(spark, *rows, *everywhere), _domains(spark, *held, "a.com", "n1.com", "n2.com", None)).collect()
    assert sorted(map(tuple, got)) == [(d, "a.com", 4, 2) for d in ("a.com", "b.com", "c.com", "d.com")]
    assert mirrors.group_mirror_domains(_index(spark, *everywhere), _domains(spark, "n1.com")).count() == 0
