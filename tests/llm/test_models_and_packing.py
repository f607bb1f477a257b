"""Encoding, language models, toxicity, similar texts and packing."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from lociform.llm import jaccard_join, language, packing, pieces, toxicity
from lociform.llm.components import connected_components

ODD = ["", " ", "   ", "a  b\n c ", "x\ty é世𓀀", "▁ a▁", "\n", "aaaa" * 50, "naïve  end "]


def sentence(rng, vocabulary, n):
    return " ".join(rng.choice(vocabulary) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_pieces_without_dropout_equal_the_model(model):
    own, other = pieces.PieceEncoder(model, 0.0, 1), SentencePieceProcessor(model_file=model)
    for text in [t for t in ODD if "▁" not in t] + ["The quick brown fox, jumping over 12 dogs."]:
        assert own.encode(text).tolist() == other.encode(text)


def test_dropout_varies_and_decodes_to_the_text(docs, model):
    texts = [*ODD, None, *["unbelievable internationalisation of segmentations"] * 20]
    encoded = pieces.encode_texts(docs(texts), "doc_id", "text", model)
    ids = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert len({tuple(ids[k]) for k in range(len(ODD) + 1, len(texts))}) > 1
    again = {r["doc_id"]: r["text"] for r in pieces.decode_texts(encoded, "doc_id", "ids", model).collect()}
    assert [again[k] for k in range(len(texts))] == texts


def test_each_occurrence_of_a_word_is_segmented_anew(model):
    encoder, whole = pieces.PieceEncoder(model, 0.1, 1), pieces.PieceEncoder(model, 0.0, 1)
    for word in ("the", "unbelievable", "internationalisationofsegmentations"):
        encoded = encoder.encode_all([" ".join([word] * 500)] * 2, np.array([1, 2]))
        assert encoded[0].tolist() != encoded[1].tolist()
        assert encoder.encode(" ".join([word] * 500), 2).tolist() == encoded[1].tolist()
        for ids in encoded:
            starts = [k for k, x in enumerate(ids) if encoder.texts[x].startswith(pieces.SPACE)]
            ways = [tuple(ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])]
            assert len(ways) == 500 and len(set(ways)) > 1 and tuple(whole.encode(word)) in ways[:250]


def skipping_merges(encoder, word, skipped):
    """The plain rule: at each turn take the best merge, or strike it out until its pieces change."""
    parts = [(k, k + 1) for k in range(len(word))]
    text = word.replace(" ", pieces.SPACE)
    rank = {encoder.texts[k]: r for r, k in encoder.merges.values()}
    struck, turn = set(), 0
    while True:
        ways = [(rank[text[a:c]], a, k) for k, ((a, b), (_, c)) in enumerate(zip(parts, parts[1:]))
                if text[a:c] in rank and (a, b, c) not in struck]
        if not ways:
            return [text[a:b] for a, b in parts]
        _, a, k = min(ways)
        if turn in skipped:
            struck.add((a, parts[k][1], parts[k + 1][1]))
        else:
            parts[k:k + 2] = [(a, parts[k + 1][1])]
        turn += 1


def test_short_and_long_words_follow_the_plain_rule(model):
    encoder, rng = pieces.PieceEncoder(model, 0.3, 5), random.Random(4)
    for k in range(400):
        word = " " + "".join(rng.choice("aeinrst") for _ in range(rng.choice([1, 3, 8, 20, 21, 22, 40])))
        key = np.array([k], np.uint64)
        turns = encoder._skipped_turns(key)
        expected = skipping_merges(encoder, word, {next(turns) for _ in range(130)})
        assert [encoder.texts[x] for x in encoder._segment_long(word, key)] == expected
        if len(word) <= pieces.SHORT:
            which = int(encoder._segmentations([word], key)[0])
            ids = encoder.ids[encoder.ends[which]:encoder.ends[which + 1]]
            assert [encoder.texts[x] for x in ids] == expected


def test_very_long_words_keep_their_text(model):
    encoder = pieces.PieceEncoder(model, 0.1, 5)
    text = "abcdefghij世\0" * 20_000 + "\0"
    assert encoder.decode(encoder.encode(text)) == text


def test_language_models_predict_held_out_texts(docs, spark):
    rng = random.Random(2)
    words = {"en": "the of and that with have this from they".split(), "de": "der und nicht auch über sich eine".split()}
    table = docs([sentence(rng, words["en"], 30) for _ in range(150)], "en").union(
        docs([sentence(rng, words["de"], 30) for _ in range(150)], "de")).union(docs([None, "", "123 !?"], None)).union(
        docs(["a.", " B", "é"], None).withColumn("doc_id", F.col("doc_id") + 900))
    rows = language.identify(table.withColumnRenamed("lang", "l"), lang_column="l").collect()
    assert {r["lang_pred"] for r in rows} == {"en", "de", "und"}
    assert {r["lang_pred"] != "und" for r in rows if r["doc_id"] >= 900} == {True}  # one letter is enough
    truth = [r["lang_pred"] for r in rows if r["held_out"] and r["lang_pred"] != "und" and r["doc_id"] < 900]
    assert abs(truth.count("en") - truth.count("de")) == 0
    assert all(0 <= r["score"] <= 1 for r in rows) and language.identify(table.limit(0)).count() == 0


def test_probabilities_of_next_letters_sum_to_one():
    keys = np.unique(language.grams(language.letter_units("abab abba baab")), return_counts=True)
    model = language.build_models({"x": keys})
    context = int(language.grams(language.letter_units("abab"))[0]) & ~0xFFFF
    every = np.array([context | c for c in range(1, 0x10000)], np.uint64)
    assert abs(np.exp(model.log_probability(every).astype(float)).sum() - 1) < 1e-3


def test_toxic_texts_are_found_by_a_chain(spark):
    rng = random.Random(3)
    rows = [(k, sentence(rng, "sun tree house river stone cloud".split(), 30) + (" awfulword" * (k % 4 == 0)),
             float(k % 2), float(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame([*rows, (-1, None, None, None)], "id long, text string, low double, toxic double")
    names = ["low", "toxic"]
    models = toxicity.train(table.where("id between 0 and 299"), names)
    found = {r["id"]: r["p_toxic"] for r in toxicity.predict(table, models, names).collect()}
    assert all((found[k] > 0.5) == (k % 4 == 0) for k in range(300, 400)) and found[-1] < 0.5
    assert len(models[1].earlier) == 1


def plain_groups(texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def changed(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_similar_texts_equal_brute_force(docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_MEMBERS", 8)  # so that groups are cut into parts
    rng = random.Random(4)
    texts = [None, "", "a b", "A  b", "a b c d e f g h", "a b c d e f g h i", "x" * 70_000]
    for size in (9, 14, 40, 200):
        base = [f"{size}w{k}" for k in range(size)]
        texts += [changed(rng, base, rng.randint(0, max(1, size // 20))) for _ in range(25)]
    shared = [f"common{k}" for k in range(50)]
    texts += [" ".join([*shared, *[f"{t}own{k}" for k in range(20)]]) for t in range(30)]
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
            jaccard_join.similar_texts(docs(texts), "doc_id", "text").collect()}
    assert [rows[k] for k in range(len(texts))] == plain_groups(texts)
    assert jaccard_join.similar_texts(docs([]), "doc_id", "text").count() == 0


def test_texts_are_looked_up_by_less_than_half_of_their_shingles():
    none = np.empty(0, np.uint64), np.empty(0, np.int64)
    for size in (20, 100, 485, 3000):
        tokens = jaccard_join.Shingler().shingles(" ".join(f"w{k}" for k in range(size + 4)))
        assert len(tokens) == size and len(jaccard_join.signatures(tokens, *none)) <= 0.45 * size + 2


def test_widespread_shingles_are_counted_in_all_texts(docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "COUNTED_SHINGLES", 60)  # so that texts are counted in several lots
    texts = docs([f"own{k} a b c d e" for k in range(300)]).coalesce(1).selectExpr("doc_id AS id", "text")
    tokens, counts = jaccard_join.costly_shingles(jaccard_join.measured_texts(texts))
    assert tokens.tolist() == jaccard_join.Shingler().shingles("a b c d e").tolist() and counts.tolist() == [300]


def test_words_are_hashed_without_keeping_them():
    shingler = jaccard_join.Shingler()
    shingler.shingles("first text of all")
    tracemalloc.start()
    for t in range(100):
        shingler.shingles(" ".join(f"{t}word{k}" for k in range(500)))
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 1 << 20


def test_words_have_the_same_hash_wherever_blocks_of_bytes_end(monkeypatch):
    words = ["a", "ab", "ba", "é" * 9, "x" * 40, "abc", "a"]
    whole = [jaccard_join.word_codes(w)[0] for w in words]
    assert len(set(whole)) == len(set(words))
    for size in (1, 5, 7, 1 << 16):
        monkeypatch.setattr(jaccard_join, "HASHED_BYTES", size)
        assert jaccard_join.word_codes("\n " + " \t".join(words).upper().replace("É", "é") + "\r").tolist() == whole


def test_only_long_texts_that_may_link_are_fetched(docs):
    rng = random.Random(9)
    texts = [" ".join(["one passage that all share", *[f"{t}own{k}" for k in range(1500 + 40 * t)]]) for t in range(12)]
    # Sketches double in length at 1,024 shingles; these near copies are on both sides of that.
    base = [f"w{k}" for k in range(1045)]
    texts += [changed(rng, base[:size], 3) for size in (1010, 1026, 1029, 1045)]
    rows = docs(texts).selectExpr("doc_id AS id", "text")
    members = rows.selectExpr("0L AS head", "0L AS part", "id", "id AS label")
    likely = jaccard_join.likely_members(members, jaccard_join.measured_texts(rows)).collect()
    assert sorted(r["id"] for r in likely) == [12, 13, 14, 15]


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(5, 5)]
    found = {r["id"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 130)}


def test_packing_is_best_fit_and_gapless(docs):
    rng = random.Random(6)
    texts = [None, "", "a", "one doc<|endoftext|>next doc", "<|endoftext|> <|endoftext|>\n<|endoftext",
             *[sentence(rng, "alpha beta gamma delta".split(), rng.randint(1, 3000)) for _ in range(80)]]
    packed = packing.pack_texts(docs(texts), packing.default_tokenizer())
    rows = packing.whole_ids(packed).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {k: [*plain.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for k, t in enumerate(texts)}
    filled = {}
    for r in rows:
        assert r["ids"] == expected[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["length"] == packing.MAX_TOKENS or r["piece"] == 0
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(map(len, expected.values()))
    for places in filled.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert ends[:-1] == [a for a, _ in sorted(places)] and ends[-1] <= packing.MAX_TOKENS
    assert len(filled) == one_at_a_time([r["length"] for r in rows])
    assert packing.sequences(packed).count() == len(filled)


def test_pipeline_ends_in_training_sequences(docs, spark):
    texts = ["one text", None, "word " * 2500]
    made = corpus_pipeline.pack_sequences(spark, docs(texts), "").collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {}
    for r in made:
        assert len(r["ids"]) == sum(p["length"] for p in r["pieces"]) <= packing.MAX_TOKENS
        for p in r["pieces"]:
            found.setdefault(p["doc_id"], {})[p["start"]] = r["ids"][p["offset"]:p["offset"] + p["length"]]
    for k, text in enumerate(texts):
        ids = [x for _, part in sorted(found[k].items()) for x in part]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def test_digests_are_those_of_the_ids_in_the_sequences(docs):
    packed = packing.pack_texts(docs(["a b c", "", "word " * 1500]), packing.default_tokenizer())
    expected = {(r["doc_id"], r["piece"], r["start"], r["length"], zlib.crc32(np.array(r["ids"], "<i4").tobytes()),
                 r["sequence_id"], r["offset"]) for r in packing.whole_ids(packed).collect()}
    assert {tuple(r) for r in packing.piece_digests(packing.sequences(packed)).collect()} == expected


def test_no_documents_make_no_sequences(docs, spark):
    none = docs(["x"]).filter("doc_id < 0")
    assert corpus_pipeline.pack_sequences(spark, none, "").collect() == []


def one_at_a_time(lengths):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        gap = min(fitting, default=packing.MAX_TOKENS)
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)
