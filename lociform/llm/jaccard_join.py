"""Exact Jaccard join of texts on word n-grams, and the groups that its links form.

Two texts link when they share at least three quarters of all their distinct 5-word shingles. All texts
rank their shingles alike, widespread ones last. Two partners have so much in common that the first
quarter of each must share a shingle (prefix filtering), so a text is looked up by these only, among
texts of about its size. Very short texts may differ in one shingle only; they are found by their whole
set and by the set without each single shingle.

Texts that meet are compared in groups around the smallest id that they met: first by sketches, which
take a few bits for each shingle, then those that are left exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.llm.common import read_table, saved, small_batches
from lociform.llm.components import connected_components

SHINGLE = 5
#: Shingles that are counted together. Of these, the ones found at least 3 times are reported.
COUNTED_SHINGLES = 1 << 22
#: Widespread shingles whose counts all tasks get, at most. Counts decide about speed, not about results.
COSTLY_SHINGLES = 200_000
#: Members of a group that are compared in one task; larger groups are cut into parts.
PART_MEMBERS = 4096
#: Up to this many ids are broadcast, with their groups, to fetch their texts.
BROADCAST_TEXTS = 200_000
#: Bits of the shortest sketches. Longer texts have longer ones, or theirs would all look alike.
SKETCH_BITS = 512
EMIT_ROWS = 1 << 20

#: Bytes of a text that are hashed together.
HASHED_BYTES = 1 << 16

PRIME, MULTIPLIER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: For each byte whether it is part of a word.
IN_WORD = ~np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def _mix(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    return x ^ (x >> np.uint64(32))


def word_codes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order: A-Z in lower case, words split at white space.

    A word's hash is the sum of one number for each of its bytes and their places, so no words are kept.
    """
    raw = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    inside = IN_WORD[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    letters, starts = raw[inside], np.flatnonzero(first[inside])
    codes = np.zeros(len(starts), np.uint64)
    for low in range(0, len(letters), HASHED_BYTES):
        some = letters[low:low + HASHED_BYTES]
        # The words that these bytes belong to; the first and last one may go on in other blocks.
        begin, end = np.searchsorted(starts, low, side="right") - 1, np.searchsorted(starts, low + len(some))
        at = np.maximum(starts[begin:end] - low, 0)
        place = np.arange(low, low + len(some)) - np.repeat(starts[begin:end], np.diff(at, append=len(some)))
        codes[begin:end] += np.add.reduceat(_mix((place << 8 | some).astype(np.uint64) + PRIME), at)
    return codes


class Shingler:
    """Turns texts into sorted arrays of 64-bit shingle hashes."""

    def shingles(self, text: str | None) -> np.ndarray:
        """The distinct shingles of ``text``: A-Z in lower case, words split at white space.

        A text with fewer than five words has one shingle; one without words has none.
        """
        codes = word_codes(text or "")
        if not len(codes):
            return codes
        n = min(SHINGLE, len(codes))
        sums = np.full(len(codes) - n + 1, n, np.uint64)
        for k in range(n):
            sums = sums * PRIME + codes[k:len(codes) - n + 1 + k]
        return np.unique(_mix(sums))


def repeated(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values found at least three times in ``tokens``, which is sorted in place, and their counts."""
    tokens.sort()
    # Between the places of two such values there is always one that is not marked.
    edges = np.flatnonzero(np.diff(tokens[2:] == tokens[:-2], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    return tokens[starts], ends - starts + 2


def band_starts(longest: int = 1 << 31) -> np.ndarray:
    """First sizes of the bands. Partners are in one band or in neighbouring ones."""
    starts = [1, 4]
    while starts[-1] <= longest:
        starts.append(max(starts[-1] + 1, (starts[-1] - 1) * 4 // 3 + 1))
    return np.array(starts)


BANDS = band_starts()


def signatures(tokens: np.ndarray, costly: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hashes by which a text meets its partners, for its band and for the next one."""
    n = len(tokens)
    if not n:
        return np.empty(0, np.uint64)
    band = int(np.searchsorted(BANDS, n, side="right")) - 1
    ranked = tokens
    if len(costly):
        at = np.minimum(np.searchsorted(costly, tokens), len(costly) - 1)
        cost = np.where(costly[at] == tokens, counts[at], 0)
        ranked = tokens[np.argsort(cost, kind="stable")]
    found = []
    # Partners have three quarters of a text's size at least, and in the next band that band's smallest size.
    for b, smallest in ((band, -(-3 * n // 4)), (band + 1, int(BANDS[band + 1]))):
        name = np.uint64(2 * b * int(PRIME) & 0xFFFFFFFFFFFFFFFF)
        allowed = int(2 * (BANDS[b + 1] - 1) // 7)
        if allowed <= 1:
            mixed = _mix(tokens ^ PRIME)
            whole = mixed.sum(dtype=np.uint64)
            found.append(_mix(np.append(whole - mixed, whole)[n * (1 - allowed):] + name))
            continue
        common = -(-3 * (n + smallest) // 7)
        found.append(_mix(ranked[:max(0, n - common + 1)] + name))
    return np.concatenate(found)


def sketch(tokens: np.ndarray) -> bytes:
    """One bit for each of 512 or more classes of shingles, set if the text has an odd number of them.

    The number of classes is a power of two and at least twice that of the shingles. The two halves of a
    sketch, one xor the other, are the sketch of half the length.
    """
    bits = max(SKETCH_BITS, 1 << (2 * len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def measured_texts(docs: DataFrame) -> DataFrame:
    """``id, n_shingles, sketch`` for each row of ``id, text``, and ``token, n`` for widespread shingles.

    A shingle can have several rows ``token, n``, one for each lot of texts that were counted together.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, held, size = Shingler(), [], 0

        def widespread() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            held.clear()
            found, n = repeated(tokens)
            return pa.RecordBatch.from_arrays(
                [pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.binary()),
                 pa.array(found.view(np.int64)), pa.array(n)], names=names)
        names = ["id", "n_shingles", "sketch", "token", "n"]
        for batch in batches:
            sizes, sketches = [], []
            for text in batch.column("text"):
                tokens = shingler.shingles(text.as_py())
                sizes.append(len(tokens))
                sketches.append(sketch(tokens))
                held.append(tokens)
                size += len(tokens)
                if size >= COUNTED_SHINGLES:
                    yield widespread()
                    size = 0
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()), none, none], names=names)
        if held:
            yield widespread()
    return docs.mapInArrow(measure, "id long, n_shingles long, sketch binary, token long, n long")


def costly_shingles(measured: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most widespread shingles of all texts and their counts, sorted by shingle."""
    rows = measured.where("token is not null").groupBy("token").agg(F.sum("n").alias("n")).orderBy(
        F.desc("n"), "token").limit(COSTLY_SHINGLES).toArrow()
    tokens = rows["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], rows["n"].to_numpy()[order]


def meeting_texts(docs: DataFrame, costly: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Who meets whom: ``head, id`` from ``id, text``, where ``head`` is the smaller id. Pairs can repeat.

    Of all texts with the same signature, each only meets the smallest, so the table grows with the
    texts however many of them are alike. One signature is one row in dozens of each text, so even one
    that all texts share is a small part of a task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(costly)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, (costly, counts) = Shingler(), shared.value
        for batch in batches:
            parts, ids, rows = [], [], 0
            texts, all_ids = batch.column("text"), batch.column("id").to_pylist()
            for k, (text, own) in enumerate(zip(texts, all_ids), 1):
                found = signatures(shingler.shingles(text.as_py()), costly, counts)
                parts.append(found)
                ids.append(np.full(len(found), own, np.int64))
                rows += len(found)
                if rows >= EMIT_ROWS or k == len(all_ids):
                    yield pa.RecordBatch.from_pydict({
                        "signature": np.concatenate(parts).view(np.int64), "id": np.concatenate(ids)})
                    parts, ids, rows = [], [], 0

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, head = None, None  # the signature that the previous batch ended with
        for batch in batches:
            signature, ids = (batch.column(c).to_numpy() for c in ("signature", "id"))
            if not len(ids):
                continue
            starts = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
            first = ids[starts]
            if signature[0] == last:
                first[0] = head
            heads = np.repeat(first, np.diff(np.append(starts, len(ids))))
            last, head = signature[-1], heads[-1]
            pairs = np.unique(np.stack([heads, ids])[:, heads != ids], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["head", "id"])

    rows = docs.mapInArrow(emit, "signature long, id long").repartition("signature")
    return rows.sortWithinPartitions("signature", "id").mapInArrow(meet, "head long, id long")


def _groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[tuple[int, int], list, list, np.ndarray]]:
    """Rows of one (head, part) after the other: the key, ids, values of ``column`` and labels."""
    key, ids, values, labels = None, [], [], []
    for batch in batches:
        for head, part, own, label, value in zip(*(batch.column(c).to_pylist() for c in (
                "head", "part", "id", "label", column))):
            if (head, part) != key:
                if len(ids) > 1:
                    yield key, ids, values, np.array(labels)
                key, ids, values, labels = (head, part), [], [], []
            ids.append(own)
            values.append(value)
            labels.append(label)
    if len(ids) > 1:
        yield key, ids, values, np.array(labels)


class Sketches:
    """The sizes and sketches of a group's texts, which rule out most of its pairs."""

    def __init__(self, sizes: list[int], sketches: list[bytes]) -> None:
        self.sizes, self.lengths = np.array(sizes), np.array([len(s) for s in sketches])
        #: For each length the rows of texts that have such a sketch or one twice as long, and these sketches.
        self.levels = {}
        for length in np.unique(self.lengths):
            rows = np.full(len(sketches), -1)
            own, longer = np.flatnonzero(self.lengths == length), np.flatnonzero(self.lengths == 2 * length)
            rows[own], rows[longer] = np.arange(len(own)), np.arange(len(longer)) + len(own)
            bits, halves = (np.frombuffer(b"".join(sketches[k] for k in some), np.uint64) for some in (own, longer))
            halves = halves.reshape(len(longer), 2, -1) if len(longer) else np.empty((0, 2, length // 8), np.uint64)
            self.levels[length] = rows, np.concatenate([bits.reshape(len(own), -1), halves[:, 0] ^ halves[:, 1]])

    def near(self, k: int, other: np.ndarray) -> np.ndarray:
        """Which texts behind the one at ``k``, of those marked in ``other``, may link with it.

        Each shingle that only one of two texts has changes one bit at most, so sketches that differ in more
        bits than the texts may differ in shingles rule a pair out. Partners' sketches are of the same length,
        or one is twice as long.
        """
        room = (self.sizes[k] + self.sizes[k + 1:]) // 7
        near = other & (np.abs(self.sizes[k + 1:] - self.sizes[k]) <= room)
        shorter = np.minimum(self.lengths[k + 1:], self.lengths[k])
        for length in (self.lengths[k] // 2, self.lengths[k]):
            some = np.flatnonzero(near & (shorter == length))
            if len(some):
                rows, bits = self.levels[length]
                near[some] = np.bitwise_count(bits[rows[some + k + 1]] ^ bits[rows[k]]).sum(axis=1) <= room[some]
        return near


def linked(ids: list[int], sets: list[np.ndarray], labels: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all texts of a group which are connected; texts with equal labels are already."""
    sketches, found = Sketches([len(s) for s in sets], [sketch(s) for s in sets]), []
    for k in range(len(ids) - 1):
        for other in np.flatnonzero(sketches.near(k, labels[k + 1:] != labels[k])) + k + 1:
            if labels[other] == labels[k]:
                continue
            common = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
            if 7 * common >= 3 * (len(sets[k]) + len(sets[other])):
                found.append((ids[k], ids[other]))
                labels[labels == labels[other]] = labels[k]
    return found


def likely_members(members: DataFrame, measured: DataFrame) -> DataFrame:
    """The ``members`` that may link with another one of their (``head``, ``part``), by sketches."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (head, part), ids, values, labels in _groups(batches, "measures"):
            sketches = Sketches([v["n_shingles"] for v in values], [v["sketch"] for v in values])
            likely = np.zeros(len(ids), bool)
            for k in range(len(ids) - 1):
                near = sketches.near(k, labels[k + 1:] != labels[k])
                likely[k] |= near.any()
                likely[k + 1:] |= near
            kept = dict(zip(np.array(ids)[likely].tolist(), labels[likely].tolist()))
            if kept:
                yield pa.RecordBatch.from_pydict({
                    "head": pa.array([head] * len(kept), pa.int64()), "part": pa.array([part] * len(kept), pa.int64()),
                    "id": pa.array(kept.keys(), pa.int64()), "label": pa.array(kept.values(), pa.int64())})
    known = measured.where("id is not null").select("id", F.struct("n_shingles", "sketch").alias("measures"))
    return members.join(known, "id").repartition("head", "part").sortWithinPartitions("head", "part", "id").mapInArrow(
        compare, "head long, part long, id long, label long")


def link_groups(docs: DataFrame, members: DataFrame, measured: DataFrame) -> DataFrame:
    """Compare the texts of each (``head``, ``part``) and return links ``a, b``.

    ``members`` has ``head, part, id, label``. Texts are fetched from ``docs`` for those that sketches
    leave over.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for _, ids, texts, labels in _groups(batches, "text"):
            if found := linked(ids, [shingler.shingles(t) for t in texts], labels):
                a, b = zip(*found)
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    members = saved(likely_members(members, measured), "likely-members")
    small = members.count() <= BROADCAST_TEXTS
    texts = docs.join(F.broadcast(members) if small else members, "id").select("head", "part", "id", "label", "text")
    # The head comes first, as most texts of a group that link at all link with it.
    return texts.repartition("head", "part").sortWithinPartitions("head", "part", "id").mapInArrow(
        link, "a long, b long")


def similar_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The group of every row: ``id_column, n_shingles, component_id``.

    ``component_id`` is the smallest id that can be reached by links, the row's own included. A null
    text, or one without words, has no shingles and no links. Ids are whole numbers; rows without one
    are left out, and of rows that repeat an id each is returned, with the links of all of them.
    """
    with small_batches(docs.sparkSession):
        return _similar_texts(docs, id_column, text_column)


def _similar_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    rows = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    measured = saved(measured_texts(rows), "measured-texts")
    pairs = saved(meeting_texts(rows, costly_shingles(measured)).distinct(), "meeting-texts")
    parts = pairs.groupBy("head").agg(F.ceil(F.count("*") / PART_MEMBERS).alias("parts"))
    heads = parts.select("head", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                         F.col("head").alias("id"), F.col("head").alias("label"))
    members = pairs.join(parts, "head").select(
        "head", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"), "id", F.col("id").alias("label"), "parts")
    links = saved(link_groups(rows, members.drop("parts").union(heads), measured), "links")
    groups = connected_components(links)
    across = saved(_across_parts(members.where("parts > 1"), groups), "links-across-parts")
    if not across.isEmpty():
        groups = connected_components(links.union(link_groups(rows, across, measured)))
    sizes = measured.where("id is not null").select("id", "n_shingles")
    return sizes.join(groups, "id", "left").select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), "n_shingles",
        F.coalesce("component", "id").cast(docs.schema[id_column].dataType).alias("component_id"))


def _across_parts(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of groups in several parts that are not connected yet, for each pair of parts."""
    known = members.join(groups, "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")
    open_heads = known.groupBy("head").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return known.join(open_heads, "head", "left_semi").withColumn("other", other).where("part != other").select(
        "head", (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("part"), "id", "label")


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar texts for every row of ``documents``."""
    return similar_texts(read_table(spark, tables_dir, "documents"), "doc_id", "text")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar texts, the one with the smallest ``doc_id``.

    Texts without words and rows without an id all stay.
    """
    similar = saved(similar_texts(docs, "doc_id", "text").where("doc_id != component_id").select(
        F.col("doc_id").alias("_similar")), "similar-texts")
    return docs.join(similar, docs["doc_id"] == F.col("_similar"), "left_anti")
