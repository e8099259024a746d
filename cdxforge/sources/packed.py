"""Many small pieces of data in few large files, each readable on its own by its place.

Tasks write files with names of their own and return the places of what they wrote.  Only places
count that reach the table in which the caller stores them: a task that is repeated leaves a file
behind that no table names.
"""

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdxforge.sources.warc import DEFAULT_BATCH_BYTES, Archives
from cdxforge.sources.workspace import arrow_filesystem
from cdxforge.workers import ship_package

MAX_FILE_BYTES = 1 << 30


class PackedWriter:
    """Appends pieces to new files under ``root``, each of about ``max_bytes`` at most."""

    def __init__(self, root: str, suffix: str, max_bytes: int = MAX_FILE_BYTES):
        self.root, self.suffix, self.max_bytes = root, suffix, max_bytes
        self.name, self.out, self.size = None, None, 0

    def add(self, data: bytes) -> tuple[str, int]:
        """Write ``data`` and return its file's name and its offset there."""
        if self.out is None or self.size + len(data) > self.max_bytes:
            self.close()
            self.name = f"part-{uuid.uuid4().hex}{self.suffix}"
            filesystem, folder = arrow_filesystem(self.root)
            filesystem.create_dir(folder, recursive=True)
            self.out = filesystem.open_output_stream(f"{folder.rstrip('/')}/{self.name}", compression=None)
        offset, self.size = self.size, self.size + len(data)
        self.out.write(data)
        return self.name, offset

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
        self.out, self.size = None, 0

    def __enter__(self) -> "PackedWriter":
        return self

    def __exit__(self, *_) -> None:
        self.close()


# Unpacked data that a reading task holds before it passes rows on; as Python objects it takes a few times that.
UNPACKED_BYTES = 8 * 1024 * 1024


def _in_batches(rows: Iterator[dict], max_bytes: int) -> Iterator[pd.DataFrame]:
    """Frames of ``rows``, each closed once its texts and binaries reach ``max_bytes``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row.values() if isinstance(v, (str, bytes)))
        if size >= max_bytes:
            yield pd.DataFrame(held)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held)


def read_packed(places: DataFrame, root: str, unpack: Callable[[dict, bytes], list[dict]], schema: str) -> DataFrame:
    """The rows that ``unpack`` makes of every place (``filename``, ``offset``, ``length``) and its bytes.

    A place that cannot be read is an error, since the table that names it promises its data.
    """
    ship_package(places.sparkSession)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for place in batch.to_dict("records"):
                    data, error = files.read(place["filename"], int(place["offset"]), int(place["length"]))
                    if error:
                        raise OSError(f"{error}: {root}/{place['filename']} at {place['offset']}")
                    yield from unpack(place, data)

        with Archives(root) as files:
            yield from _in_batches(rows(), UNPACKED_BYTES)

    by_file = places.repartition("filename", F.floor(F.col("offset") / DEFAULT_BATCH_BYTES)).sortWithinPartitions("filename", "offset")
    return by_file.mapInPandas(read, schema)
