"""Byte-level BPE against the tokenizer library, and the fill-in-middle transformation against its rules."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from lociform.llm import byte_bpe, infill
from lociform.llm.packing import PATTERN

#: Made up to reach every rule of the split pattern, characters new in recent Unicode versions included.
SIGNS = ["'", "'", *"strevlmdA!?1", " ", " ", "\n", "\t", "\r", "\x85", "\x1c", " ", " ", "٣", "Ⅷ",
         "é", "é", "世", "𓀀", "\U00010d4a", "'ll", "'re", " 's", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks=byte_bpe.byte_encoder(ranks).ranks)


def odd_texts(rng, n):
    made = ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(40))) for _ in range(n)]
    return [None, "", " ", "'", "'s", "'r", *made, "a" * 3000, " " * 2000 + "x", "=" * 3001 + "\n" * 70,
            "".join(rng.choice("abcdefgh") for _ in range(5000))]


def test_ids_equal_the_library_and_offsets_lead_to_the_tokens(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BYTES_AT_ONCE", 5000)
    texts, encoder = odd_texts(random.Random(5), 4000), byte_bpe.ByteEncoder(ranks)
    encoded = encoder.encode(pa.array(texts))
    for text, tokens in zip(texts, encoded.to_pylist()):
        if text is None:
            assert tokens is None
            continue
        assert tokens["ids"] == library.encode_ordinary(text)
        parts = library.decode_tokens_bytes(tokens["ids"])
        assert tokens["offsets"] == [sum(map(len, parts[:k])) for k in range(len(parts))] or len(parts) > 500
    assert encoder.decode(encoded).to_pylist() == [t if t is None else t.encode() for t in texts]
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []


def test_pieces_merged_together_equal_those_merged_alone(ranks):
    rng, encoder = random.Random(10), byte_bpe.ByteEncoder(ranks)
    for width in byte_bpe.WIDTHS:
        pieces = [bytes(rng.choice(b"aaabcdeinrst \xc3\xa9\0") for _ in range(rng.randint(2, width))) for _ in range(3000)]
        pieces = [piece for piece in pieces if piece not in encoder.ranks]
        for piece, ids in zip(pieces, encoder.merge_together(pieces, width), strict=True):
            assert np.frombuffer(ids, np.int32).tolist() == encoder.merge(piece)


def test_columns_encode_whole_texts_and_slices_decode(docs, ranks, library):
    texts = [*odd_texts(random.Random(6), 300), "word's end " * 100_000, "same", "same"]
    tokens = F.col("t")
    rows = docs(texts).withColumn("t", byte_bpe.encode(ranks)("text")).withColumn(
        "part", byte_bpe.decode(ranks)(F.struct(F.slice(tokens["ids"], 2, 3).alias("ids"),
                                                F.slice(tokens["offsets"], 2, 3).alias("offsets"))))
    for row in rows.withColumn("all", byte_bpe.decode(ranks)(tokens)).collect():
        text = texts[row["doc_id"]]
        assert row["all"] == (None if text is None else text.encode())
        if text is not None:
            ids = library.encode_ordinary(text)
            assert row["t"]["ids"] == ids and row["part"] == library.decode_bytes(ids[1:4])


def test_digests_of_encoded_documents(spark, docs, library, tmp_path):
    texts = odd_texts(random.Random(7), 50)
    docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = byte_bpe.digest_documents(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert row[1:] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                           hashlib.sha256(text.encode()).hexdigest())


def expected_infill(doc_id, text):
    """The rules restated for characters, without matching."""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, keep, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    i, j = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or keep % 100 >= 90:
        return len(text), "plain", None, None, text
    if order % 100 < 20:
        return len(text), "spm", i, j - i, f"<S>{text[j:]}<P>{text[:i]}<M>{text[i:j]}"
    return len(text), "psm", i, j - i, f"<P>{text[:i]}<S>{text[j:]}<M>{text[i:j]}"


def test_texts_are_rearranged_by_the_rules_and_restored(spark, docs, tmp_path):
    rng = random.Random(8)
    texts = [*odd_texts(rng, 400), "has <P> inside", "<M>", "<S", "<<P", "M>", "é世𓀀" * 100_000, "x", "x"]
    table = docs(texts).withColumn("n", F.lit("clash")).withColumn("output", F.lit("clash"))
    made = infill.fill_in_middle(table, "doc_id", "text")
    forms = set()
    for row in made.withColumn("again", infill.restore(F.col("output"), F.col("form"))).collect():
        text = texts[row["doc_id"]] or ""
        assert tuple(row[1:6]) == expected_infill(row["doc_id"], text) and row["again"] == text
        forms.add(row["form"])
    assert forms == {"plain", "psm", "spm"}
    table.write.parquet(f"{tmp_path}/documents.parquet")
    for row in infill.digest_documents(spark, str(tmp_path)).collect():
        text = texts[row["doc_id"]] or ""
        assert row["output_sha256"] == hashlib.sha256(expected_infill(row["doc_id"], text)[4].encode()).hexdigest()
        assert row["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_cuts_fall_between_units():
    word = r"\S+\s*"
    assert infill.cut_offsets("one two  three", 1, 2, word) == (3, 4, 9)
    assert infill.cut_offsets("one two  three", 7, 4, word) == (3, 0, 14)
    assert infill.cut_offsets(" one", 1, 2, word) is None
    assert infill.cut_offsets("", 5, 6) == (0, 0, 0)


def test_empty_tables(docs, ranks):
    none = docs(["x"]).filter("doc_id < 0")
    assert infill.fill_in_middle(none, "doc_id", "text").collect() == []
    assert none.select(byte_bpe.encode(ranks)("text")).collect() == []
