"""Substring deduplication: of long lines and 50-word passages that repeat anywhere, only the first stays.

Texts are compared by their words in lower case, so white space and line breaks make no difference
to a passage. Of equal places the one in the document with the smallest id stays, and within it the
first. All others are removed from their documents, with their places in the original text kept.

Passages are found in steps, so that few rows are shuffled. Each 50 words in a row are represented by
the 15 among them that have the smallest hash, wherever they stand. Neighbouring passages mostly have
the same part, and form a stretch. Where all stretches with a part are equal, the first of them is
known at once. Only of different stretches around the same part is every passage compared, once for
each different stretch and not for each of its copies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.llm.common import read_table, saved

#: Shorter lines (headings, greetings, separators) repeat by chance; they go only with a whole passage.
MIN_WORDS = 20
#: Words of a passage, and of the part that is chosen from it.
PASSAGE, PART = 50, 15

BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
MIX = np.uint64(0xD6E8FEB86659FD93)
WORD = re.compile(r"\S+")


def long_lines(text: str, min_words: int = MIN_WORDS) -> Iterator[tuple[bytes, int, int]]:
    """(digest, first word, word behind the last) of each line of at least ``min_words`` words."""
    at = 0
    for line in text.lower().split("\n"):
        words = line.split()
        if len(words) >= min_words:
            yield xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace")), at, at + len(words)
        at += len(words)


class Hashes:
    """Hashes of any words in a row of a text, from differences of running sums."""

    def __init__(self, text: str):
        words = text.lower().split()
        self.n = len(words)
        if self.n >= PASSAGE:
            codes = np.fromiter((xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) for w in words),
                                np.uint64, self.n)
            self.sums = [self._sums(codes ^ (codes >> np.uint64(31 * k)) if k else codes, k) for k in (0, 1)]

    def _sums(self, codes: np.ndarray, which: int) -> tuple[np.ndarray, np.ndarray]:
        def powers(x: int) -> np.ndarray:
            return np.cumprod(np.append(np.uint64(1), np.full(self.n, x, np.uint64)))
        sums = np.append(np.uint64(0), np.cumsum(codes * powers(BASES[which])[:-1], dtype=np.uint64))
        return sums, powers(pow(BASES[which], -1, 1 << 64))

    def of(self, start: np.ndarray, size: np.ndarray | int, which: int = 0) -> np.ndarray:
        """The hashes of ``size`` words from each ``start``; there are two kinds."""
        sums, inverse = self.sums[which]
        runs = (sums[start + size] - sums[start]) * inverse[start] + np.asarray(size).astype(np.uint64)
        runs = (runs ^ (runs >> np.uint64(32))) * MIX
        return runs ^ (runs >> np.uint64(29))


def stretches(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All passages of ``text`` by the part that stands for them.

    Returns the hash of each part, that of all words of its passages, the first word and the number of passages.
    """
    hashes = Hashes(text)
    if hashes.n < PASSAGE:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int32, np.int32))
    parts = hashes.of(np.arange(hashes.n - PART + 1), PART)
    near = np.lib.stride_tricks.sliding_window_view(parts, PASSAGE - PART + 1)
    chosen = near.argmin(axis=1) + np.arange(len(near))
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    n = np.diff(np.append(first, len(chosen)))
    return (parts[chosen[first]].view(np.int64), hashes.of(first, n + PASSAGE - 1, 1).view(np.int64),
            first.astype(np.int32), n.astype(np.int32))


def _arrow_rows(batch: pa.RecordBatch, columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    """One row for each value that the texts of ``batch`` have, with the text's id."""
    some = next(iter(columns.values()))
    row = np.repeat(np.arange(len(some)), [len(x) for x in some])
    return pa.RecordBatch.from_pydict(
        {"id": batch.column("id").take(pa.array(row)), **{k: np.concatenate(v) for k, v in columns.items()}})


def _in_slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def packed_texts(docs: DataFrame) -> DataFrame:
    """``id, text`` with compressed texts, as they are to be shuffled."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(3)
        for batch in batches:
            texts = [packer.compress(t.as_buffer()) if t.is_valid else None for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(texts, pa.binary())], names=["id", "text"])
    return docs.select("id", "text").mapInArrow(
        pack, f"id {docs.schema['id'].dataType.simpleString()}, text binary")


def unpacked(text: pa.Scalar) -> str | None:
    return zstandard.decompress(text.as_py()).decode("utf-8") if text.is_valid else None


def passage_places(docs: DataFrame) -> DataFrame:
    """Passages of ``id, text`` that an earlier place has too: ``id, first, last, keep_id, keep``.

    ``first`` and ``last`` number the words, the second one behind the end. ``keep`` is the first word of the
    place that stays.
    """
    id_type = docs.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_slices(batches):
            found = zip(*(stretches(t.as_py() or "") for t in batch.column("text")))
            yield _arrow_rows(batch, dict(zip(("part", "stretch", "first", "n"), map(list, found))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_slices(batches):
            out = {c: [np.empty(0, np.int64)] * len(batch) for c in ("part", "passage", "stretch", "step", "word")}
            for row, (text, list_) in enumerate(zip(batch.column("text"), batch.column("found"))):
                hashes = Hashes(unpacked(text) or "")
                part, stretch, first, n = (list_.values.field(k).to_numpy() for k in range(4))
                here = first + n + PASSAGE - 1 <= hashes.n
                # Another text may have the same id.
                here[here] = hashes.of(first[here], n[here] + PASSAGE - 1, 1).view(np.int64) == stretch[here]
                if not here.any():
                    continue
                part, stretch, first, n = (x[here] for x in (part, stretch, first, n))
                step = np.concatenate([np.arange(k) for k in n.tolist()])
                word = np.repeat(first, n) + step
                for c, x in zip(out, (np.repeat(part, n), hashes.of(word, PASSAGE, 1).view(np.int64),
                                      np.repeat(stretch, n), step, word.astype(np.int64))):
                    out[c][row] = x
            yield _arrow_rows(batch, out)

    every = saved(docs.mapInArrow(find, f"id {id_type}, part long, stretch long, first int, n int"), "stretches")
    parts = saved(every.groupBy("part").agg(
        F.count("*").alias("places"), F.min(F.struct("id", "first")).alias("keep"),
        (F.min("stretch") == F.max("stretch")).alias("alike")).where("places > 1").drop("places"), "repeated-parts")
    again = saved(every.join(parts, "part"), "repeated-stretches")
    alike = again.where("alike").select("id", "first", (F.col("first") + F.col("n") + PASSAGE - 1).alias("last"),
                                        F.col("keep.id").alias("keep_id"), F.col("keep.first").alias("keep"))
    different = again.where("not alike").groupBy("part", "stretch").agg(
        F.min(F.struct("id", "first", "n")).alias("at")).groupBy(F.col("at.id").alias("id")).agg(
        F.collect_list(F.struct("part", "stretch", "at.first", "at.n")).alias("found"))
    compared = saved(packed_texts(docs).join(different, "id").select("id", "text", "found").mapInArrow(
        compare, f"id {id_type}, part long, passage long, stretch long, step long, word long"), "passages")
    # Both hashes together tell passages apart: that of the part and that of all words.
    earliest = compared.groupBy("part", "passage").agg(F.min(F.struct("id", "word")).alias("keep"))
    # Passages of a stretch that follow each other in their first place too are one run.
    runs = compared.join(earliest, ["part", "passage"]).groupBy(
        "part", "stretch", F.col("keep.id").alias("keep_id"), (F.col("keep.word") - F.col("step")).alias("shift")).agg(
        F.min("step").alias("from"), F.max("step").alias("to"))
    others = again.where("not alike").select("part", "stretch", "id", "first").join(runs, ["part", "stretch"]).select(
        "id", (F.col("first") + F.col("from")).cast("int").alias("first"),
        (F.col("first") + F.col("to") + PASSAGE).cast("int").alias("last"), "keep_id",
        (F.col("shift") + F.col("from")).cast("int").alias("keep"))
    return alike.union(others).where("id != keep_id or first != keep")


def line_places(docs: DataFrame, min_words: int) -> DataFrame:
    """Long lines of ``id, text`` that an earlier place has too, as ``passage_places`` returns them."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_slices(batches):
            found = [(k, *line) for k, t in enumerate(batch.column("text")) for line in
                     long_lines(t.as_py() or "", min_words)]
            row, digest, first, last = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row, pa.int64())), pa.array(digest, pa.binary()),
                 pa.array(first, pa.int32()), pa.array(last, pa.int32())], names=["id", "digest", "first", "last"])
    id_type = docs.schema["id"].dataType.simpleString()
    lines = saved(docs.mapInArrow(find, f"id {id_type}, digest binary, first int, last int"), "lines")
    again = lines.groupBy("digest").agg(F.min(F.struct("id", "first")).alias("keep"), F.count("*").alias("n")).where(
        "n > 1")
    return lines.join(again, "digest").select(
        "id", "first", "last", F.col("keep.id").alias("keep_id"), F.col("keep.first").alias("keep")).where(
        "id != keep_id or first != keep")


def repeated_places(docs: DataFrame, id_column: str, text_column: str,
                    min_words: int = MIN_WORDS) -> DataFrame:
    """Every line and passage to remove: ``id, start, end`` and ``keep_id``, where it stays.

    A null text has none, and rows without an id take no part. Rows that repeat an id count as
    one document. ``start`` and ``end`` number the words. Counts and first places are found before rows are
    shuffled, and joined back, so that a line in a third of all documents never meets in a task.
    """
    docs = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # A passage that repeats itself at once, word by word, overlaps the place that stays.
    start = F.when(F.col("id") == F.col("keep_id"), F.greatest("first", F.col("keep") + PASSAGE)).otherwise(
        F.col("first"))
    return passage_places(docs).withColumn("first", start).union(line_places(docs, min_words)).select(
        "id", F.col("first").alias("start"), F.col("last").alias("end"), "keep_id").where("start < end")


def in_characters(text: str, places: list[dict]) -> list[dict]:
    """``places`` with offsets of characters in ``text`` instead of numbers of words."""
    words = [m.span() for m in WORD.finditer(text)] if places else []
    return [p | {"start": words[p["start"]][0], "end": words[p["end"] - 1][1]} for p in places
            if p["end"] <= len(words)]


def merged(places: list[dict]) -> list[dict]:
    """``places`` in order and without overlaps; overlapping ones with the same ``keep_id`` become one."""
    out: list[dict] = []
    for p in sorted(places, key=lambda p: (p["start"], -p["end"])):
        if out and p["start"] < (end := out[-1]["end"]):
            if p["end"] <= end:
                continue
            if p["keep_id"] == out[-1]["keep_id"]:
                out[-1]["end"] = p["end"]
                continue
            p["start"] = end
        out.append(p)
    return out


def without(text: str, places: list[dict]) -> str:
    """``text`` without ``places``. Lines of which nothing is left go with their line breaks."""
    left, start, k = [], 0, 0
    for line in text.split("\n"):
        end, at, kept, cut = start + len(line), start, [], False
        while k < len(places) and places[k]["start"] <= end:
            cut = True
            kept.append(text[at:max(at, places[k]["start"])])
            at = min(end, max(at, places[k]["end"]))
            if places[k]["end"] > end:
                break
            k += 1
        kept.append(text[at:end])
        if not cut:
            left.append(line)
        elif kept := [x.strip() for x in kept if x.strip()]:
            left.append(" ".join(kept))
        start = end + 1
    return "\n".join(left)


def remove_repeated_lines(docs: DataFrame, id_column: str, text_column: str,
                          min_words: int = MIN_WORDS) -> DataFrame:
    """Each row's text without repeated lines and passages: ``id_column, n_removed, removed, text_column``.

    ``removed`` lists the removed places in the original text as (start, end, keep_id), in order. A
    text that loses nothing is returned unchanged, null included.
    """
    places = saved(repeated_places(docs, id_column, text_column, min_words).distinct().groupBy(
        F.col("id").alias("_id")).agg(F.collect_list(F.struct("start", "end", "keep_id")).alias("removed")),
        "removed-places")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [unpacked(t) for t in batch.column("text")]
            removed = [in_characters(t or "", merged(p.as_py() or [])) for t, p in zip(whole, batch.column("removed"))]
            texts = [without(t, r) if r and t is not None else t for t, r in zip(whole, removed)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(removed, batch.column("removed").type), pa.array(texts, pa.string())],
                names=["id", "removed", "text"])
    joined = packed_texts(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))).join(
        places, F.col("id") == F.col("_id"), "left").select("id", "removed", "text")
    schema = joined.withColumn("text", F.col("text").cast("string")).schema
    return joined.mapInArrow(remove, schema).select(
        F.col("id").alias(id_column), F.size("removed").alias("n_removed"), "removed",
        F.col("text").alias(text_column))


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without lines and passages that an earlier document, or the same one, already has."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"), "doc_id", "text")
