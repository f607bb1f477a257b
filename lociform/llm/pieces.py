"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Encoding merges neighbouring pieces of a word, best score first, as the model was trained to. With
dropout, a merge is skipped when its turn comes if a keyed hash says so. Each hash gives the number of
turns up to the next skipped one, so most words need a single hash. It depends on the seed, the
document and the word's position in it, so a run can be repeated exactly on any cluster, while each
occurrence of a word is segmented anew. What a word becomes when certain turns are skipped is the same
everywhere, and is worked out once. Time grows in proportion to the text, whatever the length of its words
(for words beyond 22 characters, times the logarithm of their length).
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lociform.llm.common import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
DROPOUT = 0.1
SEED = 17
#: Segmentations that a worker keeps before it starts anew.
KEPT_WORDS = 800_000
#: A word of n characters has at most 3 (n - 1) turns; up to this length they fit into 63 bits.
SHORT = 22
#: Bits for a position in a short word.
PLACE_BITS = 5
#: Words that are segmented together, so that their tables stay in the processor's cache.
WORDS_AT_ONCE = 1 << 13
#: Characters that are encoded together.
CHARS_AT_ONCE = 1 << 20

#: A word with the spaces before it.
WORD = re.compile(r" *[^ ]+| +")
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Marks in tables of pieces: no piece (any more), and a character that is written as bytes.
NONE, BYTES = -1, -2
#: The rank of a merge that is not on the agenda, and a turn that no word has.
NEVER = (1 << 31) - 1


class PieceEncoder:
    """Segments texts by a merge-type model with byte fallback."""

    def __init__(self, path: str, dropout: float, seed: int):
        model = SentencePieceProcessor(model_file=path)
        self.texts = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        usual = {t: k for k, t in enumerate(self.texts)
                 if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))}
        if any(SPACE in t.lstrip(SPACE) for t in usual):
            raise ValueError("words can't be encoded alone: a piece has a space inside")
        self.byte = {k: bytes([int(t[3:5], 16)]) for k, t in enumerate(self.texts) if model.is_byte(k)}
        self.byte_id = {b[0]: k for k, b in self.byte.items()}
        #: The piece of each character. A text's own U+2581 is written as bytes, as it stands for a space.
        self.chars = np.full(0x110000, BYTES, np.int32)
        for t, k in usual.items():
            if len(t) == 1:
                self.chars[ord(" " if t == SPACE else t)] = k
        order = sorted(usual.values(), key=lambda k: (-model.get_score(k), k))
        rank = {k: r for r, k in enumerate(order)}
        #: Every way to make a piece of two others: the pair, the rank of the merge and its result.
        merges = sorted((usual[t[:cut]] << 32 | usual[t[cut:]], rank[k], k) for t, k in usual.items()
                        for cut in range(1, len(t)) if t[:cut] in usual and t[cut:] in usual)
        self.pairs, self.ranks, self.merged = (np.array(x) for x in zip(*merges))
        self.merges = {(pair >> 32, pair & 0xFFFFFFFF): (rank, k) for pair, rank, k in merges}
        self.dropout, self.seed = dropout, seed
        self._forget()

    def _forget(self) -> None:
        #: Segmentations are numbered. ``known`` finds that of a word without skipped turns, and ``later`` the
        #: one that follows from another by skipping one more turn.
        self.known: dict[str, int] = {}
        self.later: dict[int, int] = {}
        self.words: list[str] = []
        self.skipped, self.turns = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        """The piece ids of ``text``. A text gets a space in front, as the model expects."""
        return self.encode_all([text], np.array([key], np.int64))[0]

    def encode_all(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """The piece ids of many texts, each with the key of its document."""
        split = [[] if not t else WORD.findall(" " + t) if "  " in t or t[0] == " " or t[-1] == " " else
                 [" " + w for w in t.split(" ")] for t in texts]
        words = [w for part in split for w in part]
        sizes = [len(part) for part in split]
        place = np.concatenate([np.empty(0, np.uint64), *[np.arange(1, n + 1, dtype=np.uint64) for n in sizes]])
        keys = (np.repeat(keys.view(np.uint64), sizes) ^ (place * MIX)) * MIX + np.uint64(self.seed)
        if len(self.words) > KEPT_WORDS:
            self._forget()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        short, long = np.flatnonzero(lengths <= SHORT), np.flatnonzero(lengths > SHORT).tolist()
        which = np.full(len(words), -1)
        which[short] = self._segmentations([words[k] for k in short.tolist()] if long else words, keys[short])
        apart = [self._segment_long(words[k], keys[k:k + 1]) for k in long]
        ids = np.concatenate([self.ids, *apart])
        first, n = self.ends[which], self.ends[which + 1] - self.ends[which]
        n[long] = [len(x) for x in apart]
        first[long] = len(self.ids) + np.cumsum([0, *n[long]])[:-1]
        ends = np.append(0, np.cumsum(n))
        out = ids[np.repeat(first - ends[:-1], n) + np.arange(ends[-1])]
        cuts = ends[np.cumsum([0, *sizes])].tolist()
        return [out[a:b] for a, b in zip(cuts, cuts[1:])]

    def _segmentations(self, words: list[str], keys: np.ndarray) -> np.ndarray:
        """The number of the segmentation of each occurrence of a short word."""
        new = list(set(words).difference(self.known))
        self.known.update(zip(new, self._add(new, np.zeros(len(new), np.uint64))))
        which = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        open_, turn = np.arange(len(words)), np.full(len(words), -1)
        for draw in count():
            turn = turn + 1 + self._gaps(keys[open_], draw)
            going = turn < self.turns[which[open_]]
            open_, turn = open_[going], turn[going]
            if not len(open_):
                return which
            steps, at = np.unique(which[open_] << 6 | turn, return_inverse=True)
            steps_ = steps.tolist()
            unseen = np.array([k for k, step in enumerate(steps_) if step not in self.later], np.int64)
            before, bit = steps[unseen] >> 6, np.uint64(1) << (steps[unseen] & 63).astype(np.uint64)
            added = self._add([self.words[k] for k in before.tolist()], self.skipped[before] | bit)
            self.later.update(zip(steps[unseen].tolist(), added))
            which[open_] = np.fromiter(map(self.later.__getitem__, steps_), np.int64, len(steps_))[at]

    def _gaps(self, keys: np.ndarray, draw: int | np.ndarray) -> np.ndarray:
        """How many turns pass before the next skipped one, when each is skipped with the same probability."""
        if not self.dropout:
            return np.full(len(keys), NEVER)
        x = (keys ^ (np.asarray(draw + 1, np.uint64) * MIX)) * MIX
        x = (x ^ (x >> np.uint64(32))) * MIX
        share = ((x ^ (x >> np.uint64(29))) >> np.uint64(11)).astype(float) + 0.5
        with np.errstate(divide="ignore"):
            return np.minimum(np.log(share * 2.0 ** -53) / np.log1p(-self.dropout), NEVER).astype(np.int64)

    def _add(self, words: list[str], skipped: np.ndarray) -> list[int]:
        """Segment short words, each without its ``skipped`` turns, and number the results."""
        start, lengths = len(self.words), np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        turns, ids, sizes = [self.turns], [self.ids], []
        for at in range(0, len(order), WORDS_AT_ONCE):
            group = order[at:at + WORDS_AT_ONCE]
            for table, part in zip((turns, ids, sizes), self._segment(
                    [words[k] for k in group.tolist()], lengths[group], skipped[group])):
                table.append(part)
        self.words += [words[k] for k in order.tolist()]
        self.skipped = np.append(self.skipped, skipped[order])
        self.turns, self.ids = np.concatenate(turns), np.concatenate(ids)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.concatenate([np.empty(0, np.int64), *sizes])))
        return (start + np.argsort(order)).tolist()

    def _segment(self, words: list[str], lengths: np.ndarray,
                 skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Turns, pieces and numbers of pieces of short words; a step takes each word's next merge.

        A column of ``ids`` holds a word's pieces at the places where they start, and ``agenda`` the rank of
        merging each with the next, followed by the place. A skipped merge leaves the agenda; it can come
        back only as another merge. The last place of each column is empty and stands before and behind the word.
        """
        n, width = len(words), int(lengths.max()) + 1
        codes = np.array(words, f"U{width}").view(np.uint32).reshape(n, width).T
        places = np.arange(width)[:, None]
        ids = np.where(places < lengths, self.chars[codes], NONE).ravel()
        after = np.repeat(np.minimum(places + 1, width - 1), n, axis=1).ravel()
        before = np.repeat((places - 1) % width, n, axis=1).ravel()
        agenda = np.full((width, n), NEVER, np.int32)
        flat = agenda.ravel()
        flat[:-n] = self._planned(ids[:-n], ids[n:], np.repeat(np.arange(width - 1), n))
        turns = np.zeros(n, np.int64)
        for turn in count():
            best = agenda.min(axis=0)
            rows = np.flatnonzero(best < NEVER)
            if not len(rows):
                break
            turns[rows] += 1
            place = best[rows] & ((1 << PLACE_BITS) - 1)
            flat[place * n + rows] = NEVER
            do = (skipped[rows] >> np.uint64(turn) & np.uint64(1)) == 0
            rows, place = rows[do], place[do].astype(np.int64)
            here = place * n + rows
            gone = after[here] * n + rows
            next_ = after[gone]
            ids[here] = piece = self._merge(ids[here], ids[gone])[1]
            ids[gone], flat[gone] = NONE, NEVER
            after[here], before[next_ * n + rows] = next_, place
            flat[here] = self._planned(piece, ids[next_ * n + rows], place)
            last = before[here]
            flat[last * n + rows] = self._planned(ids[last * n + rows], piece, last)
        ids = ids.reshape(width, n).T
        row, place = np.nonzero(ids != NONE)
        return turns, *self._spelled(ids[row, place], codes.T[row, place], row, n)

    def _planned(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        rank = self._merge(left, right)[0]
        return np.where(rank < NEVER, rank << PLACE_BITS | place, NEVER)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the result of merging pieces; ``NEVER`` for pairs that don't merge."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], NEVER), self.merged[at]

    def _segment_long(self, word: str, key: np.ndarray) -> np.ndarray:
        """The pieces of a word of any length. Its agenda is a heap, and its pieces know their neighbours."""
        codes = np.array([word]).view(np.uint32)
        ids, end = self.chars[codes].tolist(), len(codes)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def plan(at: int, gone: int) -> None:
            if found := self.merges.get((ids[at], ids[gone])):
                heapq.heappush(agenda, (found[0], at, gone, after[gone], found[1]))
        for k in range(end - 1):
            plan(k, k + 1)
        turn, skips = 0, self._skipped_turns(key)
        skip = next(skips)
        while agenda:
            _, at, gone, next_, piece = heapq.heappop(agenda)
            if ids[at] == NONE or after[at] != gone or after[gone] != next_:
                continue  # one of the two has grown since
            turn += 1
            if turn > skip:
                skip = next(skips)
                continue
            ids[at], ids[gone], after[at] = piece, NONE, next_
            if next_ < end:
                before[next_] = at
                plan(at, next_)
            if before[at] >= 0:
                plan(before[at], at)
        left = np.array(ids, np.int32)
        at = np.flatnonzero(left != NONE)
        return self._spelled(left[at], codes[at], np.zeros(len(at), np.int64), 1)[0]

    def _skipped_turns(self, key: np.ndarray) -> Iterator[int]:
        turn = -1
        for draw in count(0, 64):
            for gap in self._gaps(np.repeat(key, 64), np.arange(draw, draw + 64)).tolist():
                turn += 1 + gap
                yield turn

    def _spelled(self, ids: np.ndarray, codes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` with characters that have no piece written as UTF-8 bytes, and how many each row has."""
        plain = ids != BYTES
        if not plain.all():
            spelled = [chr(c).encode("utf-8", "replace") for c in codes[~plain].tolist()]
            times = np.ones(len(ids), np.int64)
            times[~plain] = [len(b) for b in spelled]
            ids, row = np.repeat(ids, times), np.repeat(row, times)
            ids[ids == BYTES] = [self.byte_id[b] for b in b"".join(spelled)]
        return ids, np.bincount(row, minlength=n)

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded to ``ids``."""
        parts, texts, byte = [], self.texts, self.byte
        run = b""
        for k in ids.tolist():
            if k in byte:
                run += byte[k]
                continue
            if run:
                parts.append(run.decode("utf-8", "replace"))
                run = b""
            parts.append(texts[k].replace(SPACE, " "))
        return "".join([*parts, run.decode("utf-8", "replace")])[1:]


@lru_cache(2)
def piece_encoder(path: str, dropout: float, seed: int) -> PieceEncoder:
    """One encoder for each Python worker."""
    return PieceEncoder(path, dropout, seed)


def encode_texts(docs: DataFrame, id_column: str, text_column: str, model: str,
                 dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """Encode every row: ``id_column, ids``.

    A null text has null ids, an empty one has none. Dropout follows from the id, so repeated rows
    are encoded alike; rows without an id share one key. Other columns are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model, dropout, seed)
        for batch in batches:
            texts, keys = batch.column("text").to_pylist(), batch.column("key").to_numpy()
            ids, at = [], 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and size < CHARS_AT_ONCE:
                    size, end = size + len(texts[end] or ""), end + 1
                ids += encoder.encode_all([t or "" for t in texts[at:end]], keys[at:end])
                at = end
            ids = [None if t is None else x for t, x in zip(texts, ids)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.list_(pa.int32()))],
                                             names=["id", "ids"])
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(F.lit(seed), F.col(id_column)).alias("key"),
                       F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_column)


def decode_texts(encoded: DataFrame, id_column: str, ids_column: str, model: str) -> DataFrame:
    """The text of every row's piece ids: ``id_column, text``; null for null."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model, 0.0, 0)
        for batch in batches:
            texts = [None if not x.is_valid else encoder.decode(x.values.to_numpy())
                     for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())],
                                             names=["id", "text"])
    rows = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"id {id_type}, text string").withColumnRenamed("id", id_column)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of all ``documents`` with merge-dropout: ``doc_id, n_pieces, ids``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), "doc_id", "text", model)
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids")
