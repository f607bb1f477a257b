"""Lines of gzip files, read by many tasks where a file consists of independent blocks.

``bgzip`` and the tools built on it compress a file in blocks of up to 64 KB, each with its own size in
the header. A task can start at any block, so a large file is cut like plain text. An ordinary gzip
file has no such sizes and is read by one task.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.sinks.files import arrow_path

#: Compressed bytes for one task.
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
#: A block's header up to its size, and the most that a block takes.
HEADER_BYTES, BLOCK_BYTES = 18, 1 << 16
GZIP_WITH_EXTRA, SIZE_FIELD = b"\x1f\x8b\x08\x04", b"BC\x02\x00"
LINES_AT_ONCE = 20_000


def block_size(header: bytes) -> int | None:
    """The size of the block that starts with ``header``; None if none starts there."""
    if header[:4] != GZIP_WITH_EXTRA or header[12:16] != SIZE_FIELD or len(header) < HEADER_BYTES:
        return None
    return int.from_bytes(header[16:18], "little") + 1


def first_block(file: BinaryIO, start: int) -> int | None:
    """Where the first block at or after ``start`` begins."""
    file.seek(start)
    data = file.read(3 * BLOCK_BYTES)
    at = data.find(GZIP_WITH_EXTRA)
    while at >= 0:
        size = block_size(data[at:at + HEADER_BYTES])
        # The bytes of a header can occur inside a block, but not with another block right behind.
        if size and (at + size == len(data) or block_size(data[at + size:at + size + HEADER_BYTES])):
            return start + at
        at = data.find(GZIP_WITH_EXTRA, at + 1)
    return None


def block_texts(file: BinaryIO, at: int) -> Iterator[tuple[int, bytes]]:
    """The place and the text of every block from the one at ``at`` on."""
    file.seek(at)
    data, begin = b"", 0
    while True:
        size = block_size(data[begin:begin + HEADER_BYTES])
        if size is None or begin + size > len(data):
            more = file.read(READ_BYTES)
            if not more:
                if begin < len(data):
                    raise ValueError(f"the file is damaged or cut off at byte {at}")
                return
            data, begin = data[begin:] + more, 0
            continue
        yield at, zlib.decompress(data[begin:begin + size], 31)
        begin, at = begin + size, at + size


def split_lines(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """The lines of one part of a file, without their line feeds.

    They are those that begin after the first line feed in the blocks from ``start`` up to ``end``, and
    the last goes on to its end in later blocks. The first part has the file's first line as well.
    """
    first = first_block(file, start)
    if start == 0 and first != 0:
        file.seek(0)
        texts = ((0, text) for text in iter(lambda f=gzip.GzipFile(fileobj=file): f.read(READ_BYTES), b""))
    elif first is None or first >= end:
        return
    else:
        texts = block_texts(file, first)
    started, rest = start == 0, []
    for at, text in texts:
        if at >= end:
            if not started:
                return
            head, found, _ = text.partition(b"\n")
            rest.append(head)
            if found:
                yield b"".join(rest)
                return
            continue
        if not started:
            _, found, text = text.partition(b"\n")
            if not found:
                continue
            started = True
        *lines, last = text.split(b"\n")
        if lines:
            yield b"".join([*rest, lines[0]])
            yield from lines[1:]
            rest = []
        rest.append(last)
    if any(rest):
        yield b"".join(rest)


def read_gzip_lines(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Lines of all ``.gz`` and ``.bgz`` files at ``path``: ``file, part, nth, line``.

    ``part`` is the place of the line's split in its file, and ``nth`` counts the lines of a split from 0.
    """
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{gz,bgz}").load(path).select("path", "_metadata.file_name", "length"))
    splits = found.filter("length > 0").select("path", "file_name", F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("part"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, name, start in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches):
            fs, local = arrow_path(place)
            with fs.open_input_file(local) as file:
                lines, nth = split_lines(file, start, start + split_bytes), 0
                while some := [line for _, line in zip(range(LINES_AT_ONCE), lines)]:
                    n = len(some)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * n), pa.array([start] * n, pa.int64()),
                         pa.array(range(nth, nth + n), pa.int64()), pa.array(some, pa.binary())],
                        names=["file", "part", "nth", "line"])
                    nth += n
    # A set number of partitions, as adaptive execution would join these few rows in one task.
    return splits.repartition(max(1, splits.count())).mapInArrow(
        read, "file string, part long, nth long, line binary").withColumn("line", F.col("line").cast("string"))
