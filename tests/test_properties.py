"""Property tests: normalization and serialization against plain-Python statements of the rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cdxforge.functions.cdx import cdx_json
from cdxforge.functions.domains import normalize_domain
from cdxforge.schemas import CDX_COLUMNS, CDX_KEYS, CDX_OPTIONAL_KEYS

# Made-up entry text: letters, digits, dots, dashes, white space, slashes,
# colons and a few non-ASCII letters.
ENTRY = st.text(alphabet=list("abcWWw.-:/ \t\r\n019éüß"), max_size=24)


def python_normalize(entry: str) -> str:
    stripped = entry.strip(" \t\r\n").lower()
    return stripped[4:] if stripped.startswith("www.") else stripped


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ENTRY, min_size=1, max_size=60))
def test_normalize_matches_the_rule(spark, entries):
    df = spark.createDataFrame([(e,) for e in entries], "domain string")
    got = [r.n for r in df.select(normalize_domain(F.col("domain")).alias("n")).collect()]
    assert got == [python_normalize(e) for e in entries]


# Made-up field text including quotes, backslashes, control characters,
# slashes and non-ASCII.
FIELD = st.one_of(st.none(), st.text(alphabet=list('ab"\\/\t\n\x01\x1f é東') , max_size=12))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[FIELD for _ in CDX_COLUMNS]), min_size=1, max_size=60))
def test_cdx_line_round_trips(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CDX_COLUMNS))
    lines = [r.j for r in df.select(cdx_json({c: F.col(c) for c in CDX_COLUMNS}).alias("j")).collect()]
    for row, line in zip(rows, lines):
        obj = json.loads(line)
        assert list(obj) == list(CDX_KEYS)
        for key, value in zip(CDX_KEYS, row):
            want = "" if value is None and key in CDX_OPTIONAL_KEYS else value
            assert obj[key] == want
        unescaped = line.replace("\\\\", "")
        assert "\\/" not in unescaped and "\\u00e9" not in unescaped
        assert "\t" not in line and "\n" not in line and "\x01" not in line
