"""Large text files with their lines in a set order, compressed by many tasks.

A line table is cut into parts of some megabytes. Tasks compress the parts alone, and one task for each
file joins the compressed bytes. All formats allow that: bzip2 and gzip streams may follow one another, and
their readers take them as one text.
"""

from __future__ import annotations

import bz2
import gzip
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from lociform.session import stored
from lociform.sinks.files import arrow_path

#: Bytes of text that are compressed together.
PART_BYTES = 8 << 20
#: Bytes of text in a gzip block; compressed, they always fit into the block's 64 KB.
BLOCK_TEXT = 0xFF00
ENDINGS = {None: "", "bzip2": ".bz2", "gzip": ".gz", "bgzip": ".bgz"}


def gzip_blocks(text: bytes) -> bytes:
    """``text`` as gzip blocks that can be read from any of them on. An empty text gives the end mark."""
    out = []
    for at in range(0, max(len(text), 1), BLOCK_TEXT):
        part = text[at:at + BLOCK_TEXT]
        packer = zlib.compressobj(6, zlib.DEFLATED, -15)
        body = packer.compress(part) + packer.flush()
        if len(body) > BLOCK_TEXT:  # text that doesn't compress is kept as it is
            packer = zlib.compressobj(0, zlib.DEFLATED, -15)
            body = packer.compress(part) + packer.flush()
        out += [b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0", struct.pack("<H", len(body) + 25), body,
                struct.pack("<II", zlib.crc32(part), len(part))]
    return b"".join(out)


def _packed(text: bytes, compression: str | None) -> bytes:
    return {None: bytes, "bzip2": bz2.compress, "gzip": gzip.compress, "bgzip": gzip_blocks}[compression](text)


def write_text_files(lines: DataFrame, folder: str, compression: str | None = None,
                     part_bytes: int = PART_BYTES) -> DataFrame:
    """Write each file of a line table as one text file in ``folder``, lines by ``line_no``.

    ``compression`` is None, ``bzip2``, ``gzip`` or ``bgzip`` (gzip in blocks, which many tasks can read)
    and adds ``.bz2``, ``.gz`` or ``.bgz`` to the names. Every line is written byte for byte and gets a line feed. Lines with the same number keep an arbitrary order. The result has one row for
    each file: ``file, path``. Files appear under their names when they are complete, so a repeated
    task does no harm.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, first, held, size = None, None, [], 0

        def part():
            data = _packed(b"\n".join([*held, b""]), compression)
            return pa.RecordBatch.from_arrays([pa.array([c]) for c in (name, first, data)],
                                              names=["file", "first", "data"])
        for batch in batches:
            for file, line_no, line in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (file != name or size >= part_bytes):
                    yield part()
                    held, size = [], 0
                if not held:
                    name, first = file, line_no
                held.append(line)
                size += len(line)
        if held:
            yield part()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, name, out = TaskContext.get(), None, None
        done = []

        def close():
            if compression == "bgzip":
                out.write(gzip_blocks(b""))
            out.close()
            fs.move(f"{base}/_{task.taskAttemptId()}", f"{base}/{name}{ENDINGS[compression]}")
            done.append((name, f"{folder}/{name}{ENDINGS[compression]}"))
        fs, base = arrow_path(folder)
        fs.create_dir(base)
        for batch in batches:
            for file, _, data in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    if out:
                        close()
                    name, out = file, fs.open_output_stream(f"{base}/_{task.taskAttemptId()}")
                out.write(data)
        if out:
            close()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["file", "path"])

    ordered = lines.select("file", "line_no", F.coalesce("line", F.lit("")).cast("binary").alias("line"))
    parts = stored(ordered.repartitionByRange("file", "line_no").sortWithinPartitions("file", "line_no")
                   .mapInArrow(pack, "file string, first long, data binary"), "text-parts")
    return stored(parts.repartition("file").sortWithinPartitions("file", "first")
                  .mapInArrow(join, "file string, path string"), "text-files")
