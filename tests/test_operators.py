"""Operators checked against brute force: ranges, sketches, sampling, stats, text helpers."""

import math
import random

from pyspark.sql import functions as F

from cdxforge.functions.domains import is_plain_host, normalize_domain
from cdxforge.functions.text import format_bytes
from cdxforge.operators import ranges, sampling
from cdxforge.operators.filters import filter_crawl_subset
from cdxforge.plans import export, reports
from cdxforge.sources.tables import read_capture_index_table, read_domain_list_table


def test_format_bytes(spark):
    expected = {
        0: "0.00 B",
        1023: "1023.00 B",
        1024: "1.00 KB",
        1152: "1.12 KB",
        1048575: "1024.00 KB",
        1234567: "1.18 MB",
        5 * 2**30 + 2**29: "5.50 GB",
        3 * 2**40: "3.00 TB",
        2**50: "1.00 PB",
        2**60: "1024.00 PB",
    }
    df = spark.createDataFrame([(size,) for size in expected], "size long")
    got = df.select("size", format_bytes(F.col("size")).alias("text")).collect()
    assert {r["size"]: r["text"] for r in got} == expected


def test_normalization_and_host_check(spark):
    # Made-up list entries.
    raw = ["www.www.a.com", "wwwx.com", " WWW.Shop.B.co.uk\r", "https://c.com/", "d.com.", "xn--d1acufc.xn--p1ai",
           "bücher.de", "-bad.com", "a", "www.", "e.com:8080"]
    df = spark.createDataFrame([(x,) for x in raw], "domain string")
    rows = df.select(normalize_domain(F.col("domain")).alias("n")).select("n", is_plain_host(F.col("n")).alias("ok")).collect()
    assert [r.n for r in rows] == ["www.a.com", "wwwx.com", "shop.b.co.uk", "https://c.com/", "d.com.",
                                   "xn--d1acufc.xn--p1ai", "bücher.de", "-bad.com", "a", "", "e.com:8080"]
    assert [r.ok for r in rows] == [True, True, True, False, False, True, False, False, False, False, False]


def test_coalesce_ranges_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for f in range(5):
        for _ in range(60):
            start = rnd.randrange(0, 2000)
            rows.append((f"file{f}", start, rnd.randrange(1, 60)))
    df = spark.createDataFrame(rows, "filename string, offset long, length long")
    got = sorted(tuple(r) for r in ranges.coalesce_ranges(df).collect())
    want = []
    for f in sorted({r[0] for r in rows}):
        spans = sorted((o, o + n) for name, o, n in rows if name == f)
        cur_s, cur_e, k = spans[0][0], spans[0][1], 1
        for s, e in spans[1:]:
            if s <= cur_e:
                cur_e, k = max(cur_e, e), k + 1
            else:
                want.append((f, cur_s, cur_e, k, cur_e - cur_s))
                cur_s, cur_e, k = s, e, 1
        want.append((f, cur_s, cur_e, k, cur_e - cur_s))
    assert got == sorted(want)


def test_stats_and_sample(spark, sf001):
    index, domains = read_capture_index_table(spark, sf001), read_domain_list_table(spark, sf001)
    per_domain = reports.pages_per_domain(export.kept_captures(index, domains))
    values = sorted(r.n_pages for r in per_domain.collect())
    n = len(values)

    def disc(q):
        return next(v for v in values if sum(1 for x in values if x <= v) * 100 >= q * n)

    row = reports.pages_per_domain_stats(per_domain).first()
    assert (row.p50, row.p90, row.p99, row.max) == (disc(50), disc(90), disc(99), values[-1])
    approx = reports.approx_pages_per_domain_quantiles(per_domain).first()
    for q, v in ((0.5, approx.p50), (0.9, approx.p90), (0.99, approx.p99)):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        target = math.ceil(q * n)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
    records = export.cdx_export(index, domains)
    total = records.count()
    s1 = sorted(r.cdx_record for r in sampling.hash_sample(records, "cdx_record", 0.2, 5).collect())
    s2 = sorted(r.cdx_record for r in sampling.hash_sample(records.repartition(5), "cdx_record", 0.2, 5).collect())
    assert s1 == s2 and len(set(s1)) == len(s1)
    assert abs(len(s1) - 0.2 * total) <= 4 * math.sqrt(total * 0.2 * 0.8) + 1


def test_funnel_same_for_short_and_long_list_paths(spark, sf001, monkeypatch):
    from cdxforge.plans import reports

    index, domains = read_capture_index_table(spark, sf001), read_domain_list_table(spark, sf001)
    short = sorted(map(tuple, reports.eligible_funnel(index, domains).collect()))
    monkeypatch.setattr(reports, "DEFAULT_BROADCAST_LIMIT_BYTES", 0)
    long = sorted(map(tuple, reports.eligible_funnel(index, domains).collect()))
    assert short == long
    assert dict(short)["exported"] > 0


def test_fetch_read_plan_brute_force(spark):
    rnd = random.Random(11)
    rows = [(f"file{f}", rnd.randrange(0, 5000), rnd.randrange(1, 80)) for f in range(3) for _ in range(80)]
    df = spark.createDataFrame(rows, "filename string, offset long, length long")
    budget = 300
    got = sorted(tuple(r) for r in ranges.fetch_read_plan(df, budget).collect())
    merged = sorted(tuple(r) for r in ranges.coalesce_ranges(df).collect())
    want = {}
    for f in sorted({m[0] for m in merged}):
        before = 0
        for _, start, end, n, nbytes in sorted(m for m in merged if m[0] == f):
            key = (f, before // budget)
            reads, recs, s0, e0, b0 = want.get(key, (0, 0, start, end, 0))
            want[key] = (reads + 1, recs + n, min(s0, start), max(e0, end), b0 + nbytes)
            before += nbytes
    assert got == sorted((k[0], k[1], *v) for k, v in want.items())
