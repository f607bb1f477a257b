"""Byte-level BPE encoding and decoding, with the place of every token in its text.

A text is first cut into words, numbers, signs and spaces, and each of these pieces is merged alone.
The cuts are those of the split pattern that such vocabularies are made with, but no pattern is run
over the text. Every character stands for a step between a few states ("inside a word", "after the
space before a word"). Steps can be joined in any order, so a whole batch is scanned at once, as many
short stretches side by side, and the state before a character tells whether a piece starts there.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.llm.common import read_table

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
#: Bytes of text that are scanned together; a longer text is scanned alone.
BYTES_AT_ONCE = 1 << 20
#: Pieces whose tokens a worker keeps, and the longest piece that it keeps.
KEPT_PIECES, KEPT_BYTES = 300_000, 64
#: The rank of two neighbours that form no token.
NO_TOKEN = (1 << 31) - 1
#: Pieces up to these lengths are merged side by side, so many at once; longer ones alone.
WIDTHS, PIECES_AT_ONCE = (8, 16, 32, KEPT_BYTES), 1 << 15

#: Classes of characters.
LETTER, NUMBER, SIGN, SPACE = range(4)
#: More steps, for characters whose meaning depends on those after them: an apostrophe before one
#: (``'s``) or two (``'re``) letters that it forms a piece with, a blank and another white space before
#: a character that is none.
SHORT_ENDING, LONG_ENDING, BLANK, LAST_SPACE = range(4, 8)
SHORT_ENDINGS, LONG_ENDINGS = ("s", "t", "m", "d"), ("re", "ve", "ll")

#: What the character before belongs to: nothing that goes on, a word, a number, signs, white space, a
#: blank that opens the next piece, an ending that lacks one letter, and one that lacks two.
NONE, WORD, DIGITS, SIGNS, GAP, OPEN, ONE_LEFT, TWO_LEFT = range(8)
#: The next state by step, where the character starts a piece.
STARTED = [WORD, DIGITS, SIGNS, GAP, ONE_LEFT, TWO_LEFT, OPEN, NONE]
#: The next state by state and step, where the character goes on with the piece before it.
GOES_ON = {(WORD, LETTER): WORD, (OPEN, LETTER): WORD, (DIGITS, NUMBER): DIGITS, (OPEN, NUMBER): DIGITS,
           (GAP, SPACE): GAP, (ONE_LEFT, LETTER): NONE, (TWO_LEFT, LETTER): ONE_LEFT,
           **{(state, step): SIGNS for state in (SIGNS, OPEN) for step in (SIGN, SHORT_ENDING, LONG_ENDING)}}


class Steps:
    """All functions from state to state that runs of characters can make, and how they join."""

    def __init__(self) -> None:
        single = [tuple(GOES_ON.get((state, step), STARTED[step]) for state in range(8)) for step in range(8)]
        found = list(dict.fromkeys([tuple(range(8)), (NONE,) * 8, *single]))
        place = {f: k for k, f in enumerate(found)}
        for f in found:  # grows while it is read
            for g in single:
                if (joined := tuple(g[state] for state in f)) not in place:
                    place[joined] = len(found)
                    found.append(joined)
        self.size = len(found)
        self.of_step = np.array([place[f] for f in single], np.uint16)
        self.join = np.array([[place.get(tuple(g[state] for state in f), 0) for g in found] for f in found],
                             np.uint16).ravel()
        self.restart = 1
        #: The state after a run that began at the start of a text.
        self.reached = np.array([f[NONE] for f in found], np.uint8)
        self.starts = np.array([[(state, step) not in GOES_ON for step in range(8)] for state in range(8)])

    def scan(self, runs: np.ndarray) -> np.ndarray:
        """Join each entry with all before it."""
        n = len(runs)
        if n < 2:
            return runs
        length = int(n ** 0.5) + 1
        stretches = np.zeros((-(-n // length), length), np.uint16)
        stretches.ravel()[:n] = runs
        table = np.ascontiguousarray(stretches.T)
        for k in range(1, length):
            table[k] = self.join[table[k - 1].astype(np.int32) * self.size + table[k]]
        before = np.concatenate([np.zeros(1, np.uint16), self.scan(table[-1])[:-1]])
        return self.join[before.astype(np.int32) * self.size + table].T.ravel()[:n]


@lru_cache(1)
def steps() -> Steps:
    return Steps()


@lru_cache(1)
def character_classes() -> np.ndarray:
    """The class of every code point, by the Unicode version that the tokenizer library knows."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, SIGN, np.uint8)
    for name, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        library = tiktoken.Encoding(name=pattern, pat_str=pattern, special_tokens={},
                                    mergeable_ranks={bytes([k]): k for k in range(256)})
        classes[code_points(library.decode_bytes(library.encode_ordinary(every)))] = name
    return classes


def code_points(data: bytes | memoryview) -> np.ndarray:
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)


def piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces start in the UTF-8 bytes ``data``; ``texts`` has the start of every non-empty text."""
    points = code_points(data.data)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of every character
    firsts = np.searchsorted(at, texts)
    step = character_classes()[points]
    last = np.zeros(len(points) + 2, bool)
    last[firsts[1:] - 1] = last[len(points) - 1:] = True
    before_text = np.append(step[1:] != SPACE, False) & ~last[:len(points)] & (step == SPACE)
    following = np.append(points, [0, 0])
    quotes = np.flatnonzero(points == ord("'"))
    quotes = quotes[~last[quotes]]
    one, two = following[quotes + 1], following[quotes + 2]
    step[quotes[np.isin(one, [ord(c) for c in SHORT_ENDINGS])]] = SHORT_ENDING
    for a, b in LONG_ENDINGS:
        step[quotes[(one == ord(a)) & (two == ord(b)) & ~last[quotes + 1]]] = LONG_ENDING
    step[before_text] = np.where(points[before_text] == ord(" "), BLANK, LAST_SPACE)
    table = steps()
    runs = table.of_step[step]
    runs[firsts] = table.join[table.restart * table.size + runs[firsts]]
    state = np.concatenate([np.zeros(1, np.uint8), table.reached[table.scan(runs)[:-1]]])
    state[firsts] = NONE
    return at[table.starts[state, step]]


class ByteEncoder:
    """Encodes and decodes by the ranks of a vocabulary file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.of_byte = np.array([self.ranks[bytes([k])] for k in range(256)], np.int32)
        # All ways to make a token of two, as one number for each pair, and the tokens that they make.
        pairs = sorted((self.ranks[token[:k]] * len(tokens) + self.ranks[token[k:]], rank)
                       for token, rank in self.ranks.items() for k in range(1, len(token))
                       if token[:k] in self.ranks and token[k:] in self.ranks)
        self.pairs, self.made = np.array([(-1, NO_TOKEN), *pairs], np.int64).T.copy()
        #: The ids of pieces, as bytes.
        self.known: dict[bytes, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Join the two neighbours that form the token of lowest rank, leftmost first, while there are any."""
        n, ranks = len(piece), self.ranks
        ends, before = [*range(1, n + 1), 0], [*range(-1, n)]
        agenda = [(ranks[piece[k:k + 2]], k, k + 2) for k in range(n - 1) if piece[k:k + 2] in ranks]
        heapify(agenda)
        while agenda:
            _, start, end = heappop(agenda)
            middle = ends[start]
            if not middle or middle == n or ends[middle] != end:
                continue  # one of the two has been joined to another neighbour
            ends[start], ends[middle], before[end] = end, 0, start
            for a, b in ((before[start], end), (start, ends[end])):
                if a >= 0 and b and (rank := ranks.get(piece[a:b])) is not None:
                    heappush(agenda, (rank, a, b))
        out, start = [], 0
        while start < n:
            out.append(ranks[piece[start:ends[start]]])
            start = ends[start]
        return out

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that pairs of tokens form."""
        pair = left.astype(np.int64) * len(self.sizes) + right
        at = np.searchsorted(self.pairs, pair, side="right") - 1
        return np.where(self.pairs[at] == pair, self.made[at], NO_TOKEN)

    def merge_together(self, pieces: list[bytes], width: int) -> list[bytes]:
        """``merge`` for many pieces of 2 to ``width`` bytes: in each step every piece joins two neighbours.

        The ids of a piece are returned as bytes.
        """
        sizes = np.array([len(piece) for piece in pieces])
        rows = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(-1, width)
        ids, place = self.of_byte[rows], np.arange(width)
        there = place < sizes[:, None]
        ranks = np.full(rows.shape, NO_TOKEN, np.int32)
        ranks[:, :-1][there[:, 1:]] = self._rank(ids[:, :-1][there[:, 1:]], ids[:, 1:][there[:, 1:]])
        # Where the neighbours of each token start. A column more takes what is written beyond the ends.
        after = np.tile(np.minimum(place + 1, width), (len(pieces), 1))
        before = np.tile(np.arange(-1, width), (len(pieces), 1))
        active = np.arange(len(pieces))
        while True:
            at = ranks[active].argmin(axis=1)
            best = ranks[active, at]
            some = best != NO_TOKEN
            active, at, best = active[some], at[some], best[some]
            if not len(active):
                break
            joined = after[active, at]
            follower, leader = after[active, joined], before[active, at]
            ids[active, at], there[active, joined], ranks[active, joined] = best, False, NO_TOKEN
            after[active, at], before[active, follower] = follower, at
            ranks[active, at] = NO_TOKEN
            some = follower < sizes[active]
            ranks[active[some], at[some]] = self._rank(best[some], ids[active[some], follower[some]])
            some = leader >= 0
            ranks[active[some], leader[some]] = self._rank(ids[active[some], leader[some]], best[some])
        data, ends = ids[there].tobytes(), (4 * np.cumsum(there.sum(axis=1))).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def encode(self, texts: pa.StringArray) -> pa.StructArray:
        """``ids`` and ``offsets`` of every text; a token's offset is its first byte in the UTF-8 text."""
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        parts, at = [], 0
        while at < len(texts) or not parts:
            done = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, done + BYTES_AT_ONCE, side="right")))
            parts.append(self._encode(texts[at:end]))
            at = end
        return pa.concat_arrays(parts)

    def _encode(self, texts: pa.StringArray) -> pa.StructArray:
        filled = pc.fill_null(texts, "")
        sizes = pc.binary_length(filled).to_numpy().astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        data = np.frombuffer("".join(filled.to_pylist()).encode(), np.uint8)
        starts = piece_starts(data, bounds[:-1][sizes > 0]) if len(data) else np.empty(0, np.int64)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)])
        distinct = pieces.dictionary_encode()
        found = self._merged(distinct.dictionary.to_pylist())
        merged = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32) // 4,
                                          pa.array(np.frombuffer(b"".join(found), np.int32)))
        tokens = merged.take(distinct.indices)
        ids = tokens.flatten().to_numpy()
        firsts = np.concatenate([[0], np.cumsum(pc.list_value_length(tokens).to_numpy(), dtype=np.int64)])
        rows = firsts[np.searchsorted(starts, bounds)]  # the first token of every text
        offsets = np.cumsum(self.sizes[ids]) - self.sizes[ids] - np.repeat(bounds[:-1], np.diff(rows))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(rows.astype(np.int32), pa.array(values, pa.int32()))
             for values in (ids, offsets.astype(np.int32))], names=["ids", "offsets"], mask=texts.is_null())

    def _merged(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each of some distinct pieces, as bytes."""
        found = list(map(self.known.get, pieces))
        unseen, short = {}, {width: [] for width in WIDTHS}
        for piece in [piece for piece, ids in zip(pieces, found) if ids is None]:
            if (rank := self.ranks.get(piece)) is not None:
                unseen[piece] = rank.to_bytes(4, sys.byteorder)
            elif len(piece) > KEPT_BYTES:
                unseen[piece] = array("i", self.merge(piece)).tobytes()
            else:
                short[next(width for width in WIDTHS if len(piece) <= width)].append(piece)
        for width, pieces_of_width in short.items():
            for k in range(0, len(pieces_of_width), PIECES_AT_ONCE):
                some = pieces_of_width[k:k + PIECES_AT_ONCE]
                unseen.update(zip(some, self.merge_together(some, width)))
        if len(self.known) + len(unseen) > KEPT_PIECES:
            self.known.clear()
        self.known.update((piece, ids) for piece, ids in unseen.items() if len(piece) <= KEPT_BYTES)
        return [unseen[piece] if ids is None else ids for piece, ids in zip(pieces, found)]

    def decode(self, tokens: pa.StructArray) -> pa.BinaryArray:
        """The bytes that the tokens of every row stand for; the offsets tell where they begin and end."""
        ids, offsets = tokens.field("ids"), tokens.field("offsets").flatten().to_numpy()
        flat = ids.flatten()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
        firsts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        some = ends > firsts
        last = ends[some] - 1
        sizes = np.zeros(len(tokens), np.int64)
        sizes[some] = offsets[last] - offsets[firsts[some]] + self.sizes[flat.to_numpy()[last]]
        data = self.tokens.take(flat).buffers()[2] or pa.py_buffer(b"")
        bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        rows = pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(bounds), data])
        return pc.if_else(tokens.is_valid(), rows, pa.scalar(None, pa.binary()))


@lru_cache(2)
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder for each Python worker."""
    return ByteEncoder(path)


def encode(tokenizer: str) -> Callable[[Column], Column]:
    """A function of a text column that gives ``ids`` and ``offsets`` by the vocabulary file ``tokenizer``.

    Ids are those of the tokenizer library without special tokens, for texts of any length. A null text
    gives null, an empty one has no tokens.
    """
    return F.arrow_udf(lambda texts: byte_encoder(tokenizer).encode(texts),
                       "ids array<int>, offsets array<int>")


def decode(tokenizer: str) -> Callable[[Column], Column]:
    """A function of ``encode``'s result that gives the text's bytes; null for null.

    A slice of the ids, with the same slice of the offsets, gives the bytes of that slice.
    """
    return F.arrow_udf(lambda tokens: byte_encoder(tokenizer).decode(tokens), "binary")


def digest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all ``documents``: digests of the ids, written as text, and of the decoded bytes.

    The columns are ``doc_id, n_tokens, ids_sha256, decoded_sha256``. A null text counts as empty.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = read_table(spark, tables_dir, "documents")
    tokens = docs.select("doc_id", encode(path)(F.coalesce("text", F.lit(""))).alias("tokens"))
    return tokens.select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(path)(F.col("tokens")), 256).alias("decoded_sha256"))
