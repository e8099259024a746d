"""Ranged reads of WARC records from archive files.

Each planned range ``[offset, offset + length)`` is expected to hold exactly
one gzip member containing one WARC record.  Ranges are hash-partitioned by
file and sorted by offset, so every file is opened once, by one task, and
read front to back with positioned reads of just the planned bytes.  Failures
become rows with an ``error`` value; the job never aborts on a bad range.

The per-record work (gunzip, split headers from payload) is the only Python
that runs on executors, inside Arrow-batched ``mapInPandas``.
"""

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdxforge.sources.workspace import arrow_filesystem
from cdxforge.workers import ship_package

FETCHED_FIELDS = [
    T.StructField("target_uri", T.StringType(), True),
    T.StructField("warc_date", T.StringType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("payload", T.BinaryType(), True),
    T.StructField("error", T.StringType(), True),
]

MISSING_FILE = "missing_file"
OUT_OF_RANGE = "out_of_range"
CORRUPT = "corrupt"
READ_ERROR = "read_error"
MAX_BATCH_ROWS = 10_000

# Output batches are cut once their payload bytes pass this bound.
DEFAULT_BATCH_BYTES = 64 * 1024 * 1024

_CRLF2 = b"\r\n\r\n"


class CorruptRecord(ValueError):
    """The bytes are not one gzip member holding one WARC record."""


def parse_warc_member(data: bytes) -> tuple[str, str, int, bytes]:
    """Split one gzip member into (target URI, WARC date, HTTP status, payload)."""
    try:
        inflater = zlib.decompressobj(wbits=31)
        record = inflater.decompress(data)
        record += inflater.flush()
    except zlib.error as exc:
        raise CorruptRecord(str(exc)) from exc
    if not inflater.eof or inflater.unused_data:
        raise CorruptRecord("not exactly one gzip member")
    head_end = record.find(_CRLF2)
    if head_end < 0 or not record.startswith(b"WARC/"):
        raise CorruptRecord("no WARC header block")
    headers = {}
    for raw in record[:head_end].split(b"\r\n")[1:]:
        name, sep, value = raw.partition(b":")
        if sep:
            headers[name.strip().lower()] = value.strip()
    try:
        block_len = int(headers[b"content-length"])
    except (KeyError, ValueError) as exc:
        raise CorruptRecord("bad Content-Length") from exc
    block_start = head_end + len(_CRLF2)
    block = record[block_start : block_start + block_len]
    if len(block) != block_len or record[block_start + block_len :] != _CRLF2:
        raise CorruptRecord("record length does not match Content-Length")
    http_end = block.find(_CRLF2)
    if http_end < 0:
        raise CorruptRecord("no HTTP header block")
    parts = block[:http_end].split(b"\r\n", 1)[0].split(b" ")
    try:
        status = int(parts[1])
    except (IndexError, ValueError) as exc:
        raise CorruptRecord("bad HTTP status line") from exc
    uri = headers.get(b"warc-target-uri")
    date = headers.get(b"warc-date")
    return (
        uri.decode("utf-8", "replace") if uri is not None else None,
        date.decode("utf-8", "replace") if date is not None else None,
        status,
        block[http_end + len(_CRLF2) :],
    )


def _number(value) -> int | None:
    return None if pd.isna(value) else int(value)


class Archives:
    """Positioned reads below ``root`` through pyarrow's file systems; a file stays open until another is read."""

    def __init__(self, root: str):
        self.root, self.name, self.handle, self.size, self.unreadable = root, None, None, 0, False

    def _open(self, name: str | None) -> None:
        from pyarrow import fs

        self.close()
        self.name, self.unreadable = name, False
        if name is None:
            return
        try:
            filesystem, folder = arrow_filesystem(self.root)
            path = f"{folder.rstrip('/')}/{name}"
            if filesystem.get_file_info(path).type == fs.FileType.File:
                self.handle = filesystem.open_input_file(path)
                self.size = self.handle.size()
        except OSError:
            self.unreadable = True

    def read(self, name: str | None, offset: int | None, length: int | None) -> tuple[bytes | None, str | None]:
        """(bytes, None), or (None, error) when the file has no such range or cannot be read."""
        if name != self.name or (self.handle is None and not self.unreadable):
            self._open(name)
        if self.unreadable:
            return None, READ_ERROR
        if self.handle is None:
            return None, MISSING_FILE
        if offset is None or length is None or offset < 0 or length < 0 or offset + length > self.size:
            return None, OUT_OF_RANGE
        try:
            return self.handle.read_at(length, offset), None
        except OSError:
            return None, READ_ERROR

    def close(self) -> None:
        if self.handle is not None:
            self.handle.close()
        self.handle, self.size = None, 0

    def __enter__(self) -> "Archives":
        return self

    def __exit__(self, *_) -> None:
        self.close()


def _fetcher(root: str, columns: list[str], batch_bytes: int):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[dict] = []
        pending = 0
        with Archives(root) as archives:
            for batch in batches:
                for rec in batch.to_dict("records"):
                    out = {c: rec[c] for c in columns}
                    out.update(target_uri=None, warc_date=None, http_status=None, payload=None)
                    name = None if pd.isna(rec["filename"]) else rec["filename"]
                    offset, length = _number(rec["offset"]), _number(rec["length"])
                    data, error = archives.read(name, offset, length)
                    if data is not None:
                        try:
                            uri, date, status, payload = parse_warc_member(data)
                            out.update(target_uri=uri, warc_date=date, http_status=status, payload=payload)
                            pending += len(payload)
                        except CorruptRecord:
                            error = CORRUPT
                    out.update(filename=name, offset=offset, length=length, error=error)
                    rows.append(out)
                    if pending >= batch_bytes or len(rows) >= MAX_BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=columns + [f.name for f in FETCHED_FIELDS])
                        rows, pending = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns + [f.name for f in FETCHED_FIELDS])

    return fetch


def fetch_warc_ranges(ranges: DataFrame, archive_root: str, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
    """Fetch and split the WARC record of every range.

    ``ranges`` needs ``filename``, ``offset`` and ``length`` (64-bit); any
    other columns are passed through.  Output adds target_uri, warc_date,
    http_status, payload and error ('missing_file', 'out_of_range',
    'corrupt' or 'read_error'; NULL on success, and the fetched columns NULL on failure).
    """
    ship_package(ranges.sparkSession)
    typed = ranges.withColumn("offset", F.col("offset").cast("long")).withColumn(
        "length", F.col("length").cast("long")
    )
    columns = typed.columns
    schema = T.StructType(list(typed.schema.fields) + FETCHED_FIELDS)
    planned = typed.repartition("filename").sortWithinPartitions("filename", "offset", "length")
    return planned.mapInPandas(_fetcher(archive_root, columns, batch_bytes), schema)
