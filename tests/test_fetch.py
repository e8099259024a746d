"""Ranged WARC reads on made-up archives, and the checks on fetched payloads."""

import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from cdxforge.functions.digests import sha1_base32_digest
from cdxforge.plans import fetch
from cdxforge.sources.warc import fetch_warc_ranges, parse_warc_member


def _record(uri: str, body: bytes, status: int = 200) -> bytes:
    http = f"HTTP/1.1 {status} OK\r\nContent-Type: text/html\r\n\r\n".encode() + body
    head = (
        "WARC/1.0\r\nWARC-Type: response\r\nWARC-Date: 2025-07-11T16:09:35Z\r\n"
        f"WARC-Target-URI: {uri}\r\nContent-Length: {len(http)}\r\n\r\n"
    ).encode()
    return gzip.compress(head + http + b"\r\n\r\n")


def _digest(body: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()


def _archives(root):
    """Two made-up archive files; returns planned ranges (digest, url, filename, offset, length)."""
    ranges = []
    for f in range(2):
        name = f"seg{f}/file{f}.warc.gz"
        os.makedirs(os.path.join(root, f"seg{f}"), exist_ok=True)
        blob = b""
        for i in range(5):
            url = f"https://example{f}.com/page/{i}?q=é"
            body = f"<html>made-up page {f}-{i} üß</html>".encode()
            member = _record(url, body)
            ranges.append((_digest(body), url, name, len(blob), len(member)))
            blob += member
        with open(os.path.join(root, name), "wb") as out:
            out.write(blob)
    return ranges


def test_parse_member_splits_headers_and_payload():
    member = _record("https://a.com/x", b"<p>hi</p>", 404)
    uri, date, status, payload = parse_warc_member(member)
    assert (uri, date, status, payload) == ("https://a.com/x", "2025-07-11T16:09:35Z", 404, b"<p>hi</p>")


def test_fetch_ok_missing_out_of_range_and_corrupt(spark, tmp_dir):
    ranges = _archives(tmp_dir)
    # Corrupt one byte inside the second record of file 0 (made-up damage).
    target = os.path.join(tmp_dir, "seg0/file0.warc.gz")
    data = bytearray(open(target, "rb").read())
    _, _, _, off1, len1 = ranges[1]
    data[off1 + len1 // 2] ^= 0xFF
    open(target, "wb").write(bytes(data))
    size1 = os.path.getsize(os.path.join(tmp_dir, "seg1/file1.warc.gz"))
    extra = [
        ("sha1:MISSING", "https://nowhere/", "seg9/none.warc.gz", 0, 10),
        ("sha1:PASTEND", "https://late/", "seg1/file1.warc.gz", size1 - 5, 50),
    ]
    df = spark.createDataFrame(ranges + extra, "digest string, url string, filename string, offset long, length long")
    rows = {r.digest: r for r in fetch_warc_ranges(df.repartition(3), tmp_dir).collect()}
    assert len(rows) == len(ranges) + 2
    assert rows["sha1:MISSING"].error == "missing_file"
    assert rows["sha1:PASTEND"].error == "out_of_range" and rows["sha1:PASTEND"].payload is None
    corrupt = rows[ranges[1][0]]
    assert corrupt.error == "corrupt" and corrupt.payload is None and corrupt.target_uri is None
    for digest, url, _, _, _ in ranges[:1] + ranges[2:]:
        r = rows[digest]
        assert r.error is None and r.target_uri == url and r.http_status == 200
        assert _digest(bytes(r.payload)) == digest


def test_payload_check_and_failure_report(spark, tmp_dir):
    ranges = _archives(tmp_dir)
    ranges[0] = (ranges[0][0], "https://other.example/", *ranges[0][2:])
    df = spark.createDataFrame(ranges, "digest string, url string, filename string, offset long, length long")
    fetched = fetch_warc_ranges(df, tmp_dir)
    checks = {r.digest: r for r in fetch.fetched_payload_check(fetched).collect()}
    assert all(r.digest_match for r in checks.values())
    assert [d for d, r in checks.items() if not r.uri_match] == [ranges[0][0]]
    report = {r.outcome: (r.n_ranges, r.n_bytes) for r in fetch.fetch_failure_report(fetched).collect()}
    assert report == {"ok": (len(ranges), sum(r[4] for r in ranges))}


def test_range_fetch_from_lines_quarantines_bad_locators(spark, tmp_dir):
    ranges = _archives(tmp_dir)
    good = [
        '{"url":"%s","digest":"%s","filename":"%s","offset":"%d","length":"%d"}' % (u, d, f, o, n)
        for d, u, f, o, n in ranges
    ]
    # Made-up broken lines: numeric offset, negative, cut short, not an object.
    bad = [
        '{"filename":"seg0/file0.warc.gz","offset":0,"length":"10"}',
        '{"filename":"seg0/file0.warc.gz","offset":"-1","length":"10"}',
        '{"filename":"seg0/file0.warc.gz","offs',
        '"just a string"',
    ]
    lines = spark.createDataFrame([(x,) for x in good + good[:2] + bad], "line string")
    got, quarantined = fetch.split_locators(lines)
    assert got.distinct().count() == len(ranges)
    assert sorted(r.line for r in quarantined.collect()) == sorted(bad)
    fetched = fetch.range_fetch_export(lines, tmp_dir).collect()
    assert len(fetched) == len(ranges) and all(r.error is None for r in fetched)


def test_base32_digest_matches_standard_library(spark):
    bodies = [b"", b"a", "éü".encode(), bytes(range(256))]
    df = spark.createDataFrame([(b,) for b in bodies], "payload binary")
    got = [r.d for r in df.select(sha1_base32_digest(F.col("payload")).alias("d")).collect()]
    assert got == [_digest(b) for b in bodies]


def test_check_export_locators_brute_force(spark, sf001):
    import json as _json

    from cdxforge.sources.tables import read_capture_index_table, read_table
    from tests.test_validation import python_valid

    lines = read_table(spark, sf001, "cdx_lines")
    index = read_capture_index_table(spark, sf001)
    got = {(r.digest, r.filename, r.offset, r.length): (r.n_lines, r.found) for r in fetch.check_export_locators(lines, index).collect()}
    keys = {
        (r.content_digest, r.warc_filename, r.warc_record_offset, r.warc_record_length)
        for r in index.select("content_digest", "warc_filename", "warc_record_offset", "warc_record_length").collect()
    }
    want = {}
    for r in lines.collect():
        if python_valid(r.line):
            o = _json.loads(r.line)
            k = (o["digest"], o["filename"], int(o["offset"]), int(o["length"]))
            want[k] = (want.get(k, (0, None))[0] + 1, k in keys)
    assert got == want
