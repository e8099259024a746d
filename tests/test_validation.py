"""Line validation agrees with a plain-Python check on real and made-up lines."""

import json

import pytest
from pyspark.sql import functions as F

from cdxforge.schemas import CDX_KEYS
from cdxforge.sources import cdx_files
from cdxforge.sources.tables import read_table

KEYS = set(CDX_KEYS)


def ascii_digits(s: str) -> bool:
    return s != "" and all(c in "0123456789" for c in s)


def python_valid(line: str) -> bool:
    """Brute-force reading of the validity rules with the standard json module."""
    if not line.strip():
        return False
    pairs = []
    try:
        obj = json.loads(line, object_pairs_hook=lambda kv: pairs.append(kv) or dict(kv))
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False
    top = pairs[-1]
    names = [k for k, _ in top]
    if len(names) != len(set(names)) or set(names) != KEYS:
        return False
    if not all(isinstance(v, str) for _, v in top):
        return False
    return (
        len(obj["timestamp"]) == 14 and ascii_digits(obj["timestamp"])
        and ascii_digits(obj["status"]) and ascii_digits(obj["length"]) and ascii_digits(obj["offset"])
        and all(obj[k] != "" for k in ("urlkey", "url", "digest", "filename"))
    )


GOOD = json.dumps({k: "1" * 14 if k == "timestamp" else "7" for k in CDX_KEYS}, separators=(",", ":"))

# Made-up lines exercising each rule.
MADE_UP = [
    GOOD,
    GOOD.replace(",", ", ").replace(":", " : "),
    GOOD[:-1] + ',"extra":"x"}',
    GOOD[:-1] + ',"url":"again"}',
    GOOD.replace('"status":"7"', '"status":7'),
    GOOD.replace('"status":"7"', '"status":"7a"'),
    GOOD.replace('"status":"7"', '"status":"٧"'),
    GOOD.replace('"url":"7"', '"url":""'),
    GOOD.replace('"url":"7"', '"url":"a\\qb"'),
    GOOD.replace('"url":"7"', '"url":"a\tb"'),
    GOOD.replace('"url":"7"', '"url":"a\\"b\\\\c\\u00e9"'),
    GOOD + " trailing",
    GOOD[:40],
    "",
    "   ",
    "[1,2]",
    "null",
    '{"urlkey":"a"}',
]


def test_made_up_lines(spark):
    df = spark.createDataFrame([(x,) for x in MADE_UP], "line string")
    got = [r.ok for r in df.select(cdx_files.is_valid_cdx_line(F.col("line")).alias("ok")).collect()]
    assert got == [python_valid(x) for x in MADE_UP]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_real_lines(spark, data_root, folder):
    tables = str(data_root / folder) if (data_root / folder).exists() else str(data_root.parent / folder)
    lines = read_table(spark, tables, "cdx_lines")
    rows = lines.select("line", cdx_files.is_valid_cdx_line(F.col("line")).alias("ok")).collect()
    assert [r.ok for r in rows] == [python_valid(r.line) for r in rows]
    counts = cdx_files.validate_cdx_lines(lines).first()
    valid = [r.line for r in rows if r.ok]
    assert counts.n_valid == len(valid)
    assert counts.n_repeated == len(valid) - len(set(valid))
    assert counts.n_empty == sum(1 for r in rows if not r.line.strip())
    assert counts.n_lines == counts.n_empty + counts.n_invalid + counts.n_valid == len(rows)


def test_decoded_fields_reserialize_to_the_same_values(spark, sf001):
    lines = read_table(spark, sf001, "cdx_lines")
    decoded = cdx_files.decode_cdx_lines(lines).collect()
    originals = [json.loads(r.line) for r in lines.collect() if python_valid(r.line)]
    assert sorted(json.dumps([r[c] for c in r.__fields__]) for r in decoded) == sorted(
        json.dumps([o[k] for k in CDX_KEYS]) for o in originals
    )


def test_decoded_fields_serialize_back_to_the_same_values(spark, sf001):
    from cdxforge.functions.cdx import serialize_cdx_fields

    lines = read_table(spark, sf001, "cdx_lines")
    again = serialize_cdx_fields(cdx_files.decode_cdx_lines(lines)).collect()
    originals = [json.loads(r.line) for r in lines.collect() if python_valid(r.line)]

    def values(obj):
        # Optional fields print "" for missing values, so compare them that way.
        return json.dumps([obj[k] for k in CDX_KEYS])

    assert sorted(values(json.loads(r.cdx_record)) for r in again) == sorted(values(o) for o in originals)


def test_export_drift_brute_force(spark, sf001):
    from cdxforge.plans.export import cdx_export
    from cdxforge.plans.reports import export_drift
    from cdxforge.sources.tables import read_capture_index_table, read_domain_list_table

    lines = read_table(spark, sf001, "cdx_lines")
    records = cdx_export(read_capture_index_table(spark, sf001), read_domain_list_table(spark, sf001))
    got = {(r.digest): (r.status, r.n_past_lines) for r in export_drift(lines, records).collect()}
    new = {json.loads(r.cdx_record)["digest"]: json.loads(r.cdx_record) for r in records.collect()}
    past = {}
    for r in lines.collect():
        if python_valid(r.line):
            o = json.loads(r.line)
            o = {k: (o[k] if o[k] is not None else "") for k in CDX_KEYS}
            past.setdefault(o["digest"], []).append(o)
    want = {}
    for d in set(new) | set(past):
        lines_d = past.get(d, [])
        if not lines_d:
            want[d] = ("only_new", 0)
        elif d not in new:
            want[d] = ("only_past", len(lines_d))
        else:
            n = {k: (new[d][k] if new[d][k] is not None else "") for k in CDX_KEYS}
            want[d] = ("same" if all(x == n for x in lines_d) else "changed", len(lines_d))
    assert got == want
    assert {s for s, _ in got.values()} >= {"only_new", "same"}
