"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of letter 4-grams. A text goes to the language
whose model needs the fewest bits per character. It is accepted if that figure is no higher than
for nearly all texts of the language that were held back from the counts.

4-grams are counted with Spark over all training texts. Lower orders follow from them: Kneser-Ney
counts how many different letters precede a shorter gram, not how often it occurs. All grams are
64-bit hashes in sorted arrays, one array for all languages and each order, so a letter costs one
binary search however many languages there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lociform.llm.common import read_table

ORDER = 4
DISCOUNT = 0.75
#: Share of held-back texts of a language that its rejection limit accepts.
ACCEPTED = 0.995
#: Characters that count as evidence in the score, however long the text is.
EVIDENCE = 20.0
#: Texts are read in slices of this many characters, to bound memory.
SLICE = 1 << 19

MASK = np.uint64(0xFFFF)
UNIT = np.uint64(16)


@lru_cache(1)
def _letters() -> np.ndarray:
    """Maps each code point to its lower-case letter in 16 bits, and all but letters to a space."""
    table = np.full(0x110000, 32, np.uint16)
    for c in range(0x110000):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = min(ord(low) if len(low) == 1 else c, 0xFFFF)
    return table


def letter_units(text: str) -> np.ndarray:
    """The letters of ``text`` in lower case, with one space between words and at both ends.

    A single letter has a second space behind it, so that it makes a 4-gram as well.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    units = np.concatenate([[32], _letters()[codes], [32]]).astype(np.uint64)
    units = units[np.concatenate([[True], (units[1:] != 32) | (units[:-1] != 32)])]
    return np.append(units, np.uint64(32)) if len(units) == 3 else units


def grams(units: np.ndarray) -> np.ndarray:
    """The 4-grams of ``units`` as 64-bit keys; the last letter is in the lowest bits."""
    if len(units) < ORDER:
        return np.empty(0, np.uint64)
    keys = units[:-3] << np.uint64(48)
    for k in (1, 2, 3):
        keys |= units[k:len(units) - 3 + k] << np.uint64(16 * (3 - k))
    return keys


def slices(text: str) -> Iterator[np.ndarray]:
    """The 4-grams of the whole text, slice by slice; slices overlap so that none is lost."""
    units = letter_units(text)
    for start in range(0, max(1, len(units) - ORDER + 1), SLICE):
        yield grams(units[start:start + SLICE + ORDER - 1])


def count_grams(texts: DataFrame) -> DataFrame:
    """Counts of 4-grams by language: ``lang, gram, n`` from ``lang, text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list] = {}
            size = 0
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                for keys in slices(text.as_py()):
                    by_lang.setdefault(lang, []).append(keys)
                    size += len(keys)
                if size > 16 * SLICE:
                    yield from _counted(by_lang)
                    by_lang, size = {}, 0
            yield from _counted(by_lang)
    found = texts.mapInArrow(count, "lang string, gram long, n long")
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _counted(by_lang: dict[str, list]) -> Iterator[pa.RecordBatch]:
    for lang, parts in by_lang.items():
        keys, n = np.unique(np.concatenate(parts), return_counts=True)
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(keys), pa.string()), "gram": keys.view(np.int64), "n": n})


@dataclass
class LanguageModels:
    """Log-probabilities of grams and back-off weights of contexts for all languages.

    ``grams[k]`` is a sorted array of (k+1)-grams and ``log_p[k]`` has a row for each of them with
    one column per language; ``contexts[k]`` and ``log_backoff[k]`` hold the contexts of these grams.
    """

    languages: list[str]
    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_backoff: list[np.ndarray]

    def log_probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The log-probability of each gram's last letter, given those before it, by language."""
        if order == 0:
            return np.full((len(keys), len(self.languages)), -np.log(0xFFFF), np.float32)
        at, known = _find(self.grams[order - 1], keys)
        out = self.log_p[order - 1][at]
        if not known.all():
            rest = keys[~known]
            at, seen = _find(self.contexts[order - 1], rest >> UNIT)
            weight = np.where(seen[:, None], self.log_backoff[order - 1][at], 0)
            out[~known] = weight + self.log_probability(_suffix(rest, order - 1), order - 1)
        return out

    def cross_entropy(self, text: str) -> np.ndarray | None:
        """Nats per character by language; None for a text without letters."""
        total, n = np.zeros(len(self.languages)), 0
        for keys in slices(text):
            total -= self.log_probability(keys).sum(axis=0, dtype=np.float64)
            n += len(keys)
        return total / n if n else None


def _suffix(keys: np.ndarray, length: int) -> np.ndarray:
    return keys & np.uint64((1 << 16 * length) - 1)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def build_models(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Estimate the models from each language's sorted 4-grams and their counts."""
    languages = sorted(counts)
    tables: list[dict] = [dict(counts)]
    for length in (3, 2, 1):  # how many letters precede each shorter gram
        tables.insert(0, {lang: np.unique(_suffix(keys, length), return_counts=True)
                          for lang, (keys, _) in tables[0].items()})
    model = LanguageModels(languages, [], [], [], [])
    for order in range(1, ORDER + 1):
        by_lang = tables[order - 1]
        union = np.unique(np.concatenate([by_lang[x][0] for x in languages]))
        contexts = np.unique(union >> UNIT)
        lower = model.log_probability(_suffix(union, order - 1), order - 1)
        log_p = np.empty((len(union), len(languages)), np.float32)
        backoff = np.zeros((len(contexts), len(languages)), np.float32)
        for column, lang in enumerate(languages):
            keys, n = by_lang[lang]
            context = np.searchsorted(contexts, keys >> UNIT)
            total = np.bincount(context, n, len(contexts))
            types = np.bincount(context, minlength=len(contexts))
            weight = np.where(total > 0, DISCOUNT * types / np.maximum(total, 1), 1.0)
            own = np.zeros(len(union))
            own[np.searchsorted(union, keys)] = (n - DISCOUNT) / total[context]
            back = weight[np.searchsorted(contexts, union >> UNIT)]
            log_p[:, column] = np.log(own + back * np.exp(lower[:, column].astype(float)))
            backoff[:, column] = np.log(weight)
        for into, value in ((model.grams, union), (model.log_p, log_p), (model.contexts, contexts),
                            (model.log_backoff, backoff)):
            into.append(value)
    return model


def train(texts: DataFrame) -> LanguageModels | None:
    """Count all ``texts`` (``lang, text``, neither null) and build the models; None without any letters.

    Every counted 4-gram comes to the driver, once for each language. Languages use few of all letter
    sequences, so their number grows with about the cube root of the text.
    """
    table = count_grams(texts).toArrow()
    keys = table["gram"].to_numpy().view(np.uint64)
    n = table["n"].to_numpy()
    langs = table["lang"].combine_chunks().dictionary_encode()
    by_lang = {}
    for code, lang in enumerate(langs.dictionary.to_pylist()):
        own = np.flatnonzero(langs.indices.to_numpy() == code)
        own = own[np.argsort(keys[own])]
        by_lang[lang] = keys[own], n[own]
    return build_models(by_lang) if by_lang else None


def score_texts(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """Score ``id, text, lang``: ``id, lang, best, entropy, score``; ``best`` is ``und`` without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py()
                bits = model.cross_entropy(text) if model and text else None
                if bits is None or not any(map(str.isalpha, text)):
                    rows.append(("und", None, 0.0))
                    continue
                k = int(bits.argmin())
                rows.append((model.languages[k], float(bits[k]),
                             float(1 / np.exp(EVIDENCE * (bits[k] - bits)).sum())))
            best, entropy, sure = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("lang"), pa.array(best, pa.string()),
                 pa.array(entropy, pa.float64()), pa.array(sure, pa.float64())],
                names=["id", "lang", "best", "entropy", "score"])
    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "lang", "text").mapInArrow(
        score, f"id {id_type}, lang string, best string, entropy double, score double")


def fold(id_column: Column) -> Column:
    """A number that depends only on the id; texts with remainder 1 by 3 are held out."""
    return F.crc32(id_column.cast("string"))


def identify(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             lang_column: str = "lang") -> DataFrame:
    """Predict the language of every row: ``id_column, held_out, lang_pred, score, accepted``.

    The models learn from rows that are not held out and have a language. A tenth of these is kept
    from the counts and sets each language's rejection limit. ``lang_pred`` is always a learned
    language, or ``und`` for texts that are null or without letters; ``accepted`` is false for
    those and for texts that no model fits. A row without an id is held out. Repeated rows are
    judged one by one and other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.col(lang_column).cast("string").alias("lang"))
    number = fold(F.col("id"))
    learn = rows.where((number % 3 != 1) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    calibrate = F.floor(number / 3) % 10 == 0
    models = train(learn.where(~calibrate).select("lang", "text"))
    limits = {r["best"]: r["most"] for r in score_texts(learn.where(calibrate), models).where(
        "best = lang").groupBy("best").agg(F.percentile_approx(
            "entropy", ACCEPTED, 10_000).alias("most")).collect()}
    limit = F.coalesce(*[F.when(F.col("best") == x, F.lit(y)) for x, y in limits.items()],
                       F.lit(float("inf")))
    return score_texts(rows, models).select(
        F.col("id").alias(id_column), F.coalesce(fold(F.col("id")) % 3 == 1, F.lit(True)).alias("held_out"),
        F.col("best").alias("lang_pred"), "score",
        F.coalesce(F.col("entropy") <= limit, F.lit(False)).alias("accepted"))


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every row of ``documents``."""
    return identify(read_table(spark, tables_dir, "documents"))
