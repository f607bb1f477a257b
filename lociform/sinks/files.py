"""Files on any file system that Spark can reach: small ones from the driver, large ones from tasks."""

from __future__ import annotations

import re

from pyarrow import fs as pafs
from pyspark.sql import SparkSession


def arrow_path(path: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a path or URI, for use in tasks, and the path as it takes it."""
    if path.startswith("file:") or "://" not in path:
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))  # Arrow knows Hadoop's s3a as s3


def _located(path: str):
    """Hadoop's file system for ``path``, and the path as it takes it.

    Local files are accessed without checksum files, so that other tools may edit them.
    """
    spark = SparkSession.active()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return (fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs), place


def exists(path: str) -> bool:
    fs, place = _located(path)
    return fs.exists(place)


def size(path: str) -> int:
    """Bytes of a file, or of all files below a folder."""
    fs, place = _located(path)
    return fs.getContentSummary(place).getLength()


def write_text(path: str, text: str) -> None:
    fs, place = _located(path)
    out = fs.create(place, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(path: str) -> str:
    fs, place = _located(path)
    stream = fs.open(place)
    try:
        return SparkSession.active()._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
