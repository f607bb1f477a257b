"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces; the first piece takes the rest. Pieces
are then packed best-fit: from the longest to the shortest, each into the smallest gap that holds it.

Lengths are whole numbers up to the sequence length, so pieces and gaps are both sorted by ranges
of equal size. A step matches one range of pieces with the gaps that follow it in size, all at once:
where many pieces want equal gaps, the piece's rank within its length decides which gap it gets. The
gaps are updated and the next range follows. Only the number of pieces of each length is needed to
plan the steps; pieces are ranked and placed by Spark.

Tasks number the pieces of each length while they tokenise, so a piece's rank is that number plus what
earlier tasks counted. The ids move only once, into their sequences, with two bytes for each if the
vocabulary allows.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.taskcontext import TaskContext

from lociform.llm.common import read_table, saved
from lociform.operators.joins import maybe_broadcast

MAX_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"

#: How byte-level tokenizers of this family split a text before they merge.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
           r"""|\s+(?!\S)|\s+""")

#: Tokens that stand for themselves wherever a text has them, and are not in the rank file.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

#: Ids below this fit into two bytes.
SHORT_IDS = 1 << 16


@lru_cache(2)
def encoder(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, one for each Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


def cut_pieces(n: int, max_tokens: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens; all are full but perhaps the first."""
    start, end = 0, (n - 1) % max_tokens + 1
    while start < n:
        yield start, end - start
        start, end = end, end + max_tokens


def tokenized_pieces(docs: DataFrame, id_column: str, text_column: str, tokenizer: str,
                     max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Cut every row's tokens into pieces: ``id_column, piece, start, length, task, nth, ids``.

    A null text is empty and has one piece with the end id only. ``nth`` counts the pieces of one length in
    a task from 0. The ids of a small vocabulary are in a form that ``whole_ids`` reads.
    """
    short = encoder(tokenizer).n_vocab <= SHORT_IDS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoder(tokenizer).encode, allowed_special="all")
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, parts = [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), END_ID], np.int32)
                parts.append(ids)
                rows += [(row, k, *cut) for k, cut in enumerate(cut_pieces(len(ids), max_tokens))]
            row, piece, start, length = zip(*rows) if rows else ((),) * 4
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            nth = []
            for n in length:
                nth.append(seen[n])
                seen[n] += 1
            ids = np.concatenate([np.empty(0, np.int32), *parts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array([task] * len(row), pa.int32()),
                 pa.array(nth, pa.int64()), pa.ListArray.from_arrays(
                     offsets, ids.astype(np.uint16).view(np.int16) if short else ids)],
                names=["id", "piece", "start", "length", "task", "nth", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, task int, nth long, "
        f"ids array<{'smallint' if short else 'int'}>").withColumnRenamed("id", id_column)


def whole_ids(df: DataFrame) -> DataFrame:
    """``df`` with ``ids`` as integers, if they are in two bytes."""
    if df.schema["ids"].dataType == T.ArrayType(T.ShortType()):
        return df.withColumn("ids", F.transform("ids", lambda x: x.cast("int").bitwiseAND(SHORT_IDS - 1)))
    return df


def plan_best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Plan where the pieces of each length go: best fit, longest first.

    ``counts`` has the number of pieces by length. Each step of the result is ``(length, first,
    last, sequence, each, offset)``: the pieces of this length with ranks from ``first`` up to
    ``last`` go into the sequences from ``sequence`` on, ``each`` into one, from ``offset`` on. The
    plan is the same as if pieces were placed one at a time, but a step places a whole range.
    """
    steps, opened = [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # by size, ranges (first sequence, number)
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        for gap in [*sorted(g for g in gaps if g >= length), size]:
            each = gap // length
            while rank < total and (gap == size or gaps.get(gap)):
                need = -(-(total - rank) // each)
                if gap == size:
                    first, number, opened = opened, need, opened + need
                else:
                    first, number = gaps[gap].pop()
                    if number > need:
                        gaps[gap].append((first + need, number - need))
                        number = need
                placed = min(total - rank, number * each)
                steps.append((length, rank, rank + placed, first, each, size - gap))
                rank += placed
                full, rest = divmod(placed, each)
                for at, n, filled in ((first, full, each), (first + full, int(rest > 0), rest)):
                    if n and (left := gap - filled * length):
                        gaps.setdefault(left, []).append((at, n))
            if not gaps.get(gap, True):
                del gaps[gap]
    return steps


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, a saved table with ``length, task, nth``.

    Sequences are filled without gaps from 0. What earlier tasks counted is a table with one row for each
    task and length; while it is small, the pieces stay where they are. The plan that all tasks get has a
    few steps for each of the ``max_tokens`` lengths.
    """
    spark = pieces.sparkSession
    in_task = saved(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    before = saved(in_task.withColumn("_before", F.sum("n").over(
        Window.partitionBy("length").orderBy("task")) - F.col("n")).drop("n"), "earlier-pieces")
    counts = {r["length"]: r["n"] for r in in_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    steps = spark.createDataFrame(
        plan_best_fit(counts, max_tokens),
        "_length long, _first long, _last long, _sequence long, _each long, _offset long")
    ranked = pieces.join(maybe_broadcast(before), ["length", "task"]).withColumn(
        "_rank", F.col("nth") + F.col("_before"))
    nth = F.col("_rank") - F.col("_first")
    return ranked.join(F.broadcast(steps), (F.col("length") == F.col("_length")) & (
        F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last"))).select(
        *[F.col(f"`{c}`") for c in pieces.columns if c not in ("task", "nth")],
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"))


def pack_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenise and pack ``doc_id, text``: one row per piece with its ids and its place in a sequence.

    ``whole_ids`` reads the ids. Repeated rows are packed one by one; a row without an id is packed too. Other columns are not
    read. An empty table gives no pieces.
    """
    pieces = saved(tokenized_pieces(docs, "doc_id", "text", tokenizer), "pieces", "zstd")
    return pack(pieces)


def sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed pieces into training sequences: ``sequence_id, ids, pieces``.

    ``pieces`` lists what a sequence is made of, as (offset, doc_id, piece, start, length). ``whole_ids``
    reads the ids.
    """
    places = ["offset", "doc_id", "piece", "start", "length"]
    parts = F.sort_array(F.collect_list(F.struct(*places, "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"),
        F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))


def piece_digests(made: DataFrame) -> DataFrame:
    """One row per piece of the sequences ``made``, with the CRC-32 of its ids as little-endian integers.

    The columns are ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, ids = batch.column("pieces"), batch.column("ids")
            part, row = pieces.flatten(), pc.list_parent_indices(pieces)
            offset, length = part.field("offset"), part.field("length")
            flat = ids.flatten().to_numpy()
            data = memoryview((flat.view(np.uint16) if flat.dtype == np.int16 else flat).astype("<i4").tobytes())
            first = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
            starts = first[row.to_numpy()] + offset.to_numpy()
            crc = [zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(starts.tolist(), length.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.field("doc_id"), part.field("piece"), part.field("start"), length,
                 pa.array(crc, pa.int64()), batch.column("sequence_id").take(row), offset],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    id_type = made.schema["pieces"].dataType.elementType["doc_id"].dataType.simpleString()
    return made.select("sequence_id", "ids", "pieces").mapInArrow(
        digests, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, "
        "sequence_id long, offset long")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack ``documents`` into sequences of 1,024 tokens; places and digests of all their pieces.

    The sequences are written to the work folder, and the result is taken from them.
    """
    packed = pack_texts(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return piece_digests(saved(sequences(packed), "sequences", "zstd"))
