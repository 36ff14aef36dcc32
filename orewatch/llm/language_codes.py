"""Language identification by error-correcting output codes.

Each language has a binary codeword. For every bit, a logistic classifier over
hashed character n-grams learns to tell the languages whose codeword has a 1 there
from the others. A text's bits are decoded to the codeword with the smallest
logistic loss, each bit weighted by how well its classifier does on its training
rows, so a weak bit can be outvoted. Texts for which two codewords are
almost equally near are flagged as ambiguous.

Training takes at most ``SAMPLE`` labelled documents, split evenly between the
languages and turned into n-gram frequencies of fixed length inside Spark's tasks.

Nulls and edge cases: a text that is null or has no letter is ``und`` with score 0
and ambiguous; so is every text if no row has a language. Rows without a language
are not learned from. Whole texts are read, however long.
"""

from __future__ import annotations

import sys
from functools import cache
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orewatch.llm.tables import id_bucket, map_texts, read, sample_per_group

SAMPLE = 4096
FEATURES = 4096
AMBIGUOUS = 0.5  # score below which the nearest codeword is hardly nearer than the next
EXHAUSTIVE = 7  # languages up to which every two-way split gets a bit
LONG_CODE = 64  # bits for more languages than that
BLOCK = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_frequencies(text: str | None) -> np.ndarray | None:
    """Square roots of the shares of hashed 1- to 3-grams over letters, words edged by spaces; None without letters."""
    counts, tail = np.zeros(FEATURES), np.array([32, 32], np.uint32)
    seen = False
    for first in range(0, len(text or ""), BLOCK):
        points = np.frombuffer(text[first:first + BLOCK].lower().encode("utf-32-le"), np.uint32)
        letter = _letters()[points]
        seen = seen or bool(letter.any())
        points = np.concatenate([tail, np.where(letter, points, 32)]).astype(np.uint32)
        points = points[np.concatenate([[True, True], (points[2:] != 32) | (points[1:-1] != 32)])]
        a, b, c = points[:-2], points[1:-1], points[2:]
        for hashed in (c * np.uint32(2654435761), (b * np.uint32(40503) + c) * np.uint32(2246822519),
                       ((a * np.uint32(40503) + b) * np.uint32(40503) + c) * np.uint32(3266489917)):
            counts += np.bincount(hashed >> np.uint32(20), minlength=FEATURES)
        tail = points[-2:]
    return np.sqrt(counts / counts.sum()).astype(np.float32) if seen else None


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language; every column splits the languages in two."""
    if languages <= EXHAUSTIVE:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(languages - 1, 0)) if -1 in rest]
        return np.array(splits, float).T.reshape(languages, len(splits))
    draws = np.random.default_rng(0).choice([1.0, -1.0], (200, languages, LONG_CODE))
    closest = [np.max(d @ d.T - 2 * LONG_CODE * np.eye(languages)) for d in draws]
    return draws[int(np.argmin(closest))]


class LanguageCodes:
    """Classifiers for the bits of each language's codeword."""

    def __init__(self, features: np.ndarray, languages: list[str], steps: int = 300):
        self.languages = sorted(set(languages))
        self.codes = codewords(len(self.languages))
        targets = self.codes[np.searchsorted(self.languages, languages)] if languages else np.zeros((0, 0))
        self.weights = np.zeros((FEATURES, self.codes.shape[1]), np.float32)
        self.bias = np.zeros(self.codes.shape[1], np.float32)
        if not targets.size:
            self.trust = np.ones(self.codes.shape[1])
            return
        speed = np.zeros_like(self.weights)
        for _ in range(steps):
            margins = targets * (features @ self.weights + self.bias)
            pull = (targets / (1 + np.exp(np.clip(margins, -30, 30)))).astype(np.float32)
            speed = 0.9 * speed + features.T @ pull / len(features) - 1e-5 * self.weights
            self.weights += 8 * speed
            self.bias += pull.mean(0)
        right = (targets * (features @ self.weights + self.bias) > 0).mean(0)
        self.trust = np.clip(2 * right - 1, 0.05, 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The nearest language, its share of belief between 0 and 1, and whether that is ambiguous."""
        features = ngram_frequencies(text) if self.languages else None
        if features is None:
            return "und", 0.0, True
        bits = features @ self.weights + self.bias
        losses = np.logaddexp(0, -self.codes * bits) @ self.trust
        belief = np.exp(losses.min() - losses)
        score = float(1 / belief.sum())
        return self.languages[int(losses.argmin())], score, score < AMBIGUOUS


def train(rows: DataFrame, sample: int = SAMPLE) -> LanguageCodes:
    """Learn from at most ``sample`` of the rows (doc_id, text, lang) that have a language."""
    labelled = rows.where("lang IS NOT NULL")
    languages = max(labelled.select("lang").distinct().count(), 1)
    chosen = sample_per_group(labelled.select("doc_id", "lang"), "doc_id", "lang", max(sample // languages, 1))
    texts = labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")

    def start():
        def features(text):
            found = ngram_frequencies(text)
            return (None if found is None else found.astype(np.float16).tobytes(),)
        return features

    found = map_texts(texts, ["doc_id", "lang"], "features binary", start).where("features IS NOT NULL")
    table = found.toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    matrix = np.frombuffer(b"".join(table["features"].to_pylist()), np.float16).reshape(-1, FEATURES)
    return LanguageCodes(matrix.astype(np.float32), table["lang"].to_pylist())


def predict_languages(docs: DataFrame, model: LanguageCodes) -> DataFrame:
    """Per document: lang_pred, score and ambiguous."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, ["doc_id"], "lang_pred string, score double, ambiguous boolean",
                     lambda: shared.value.predict)


def label_languages(docs: DataFrame, model: LanguageCodes) -> DataFrame:
    """The documents, all columns kept, with the predicted language in ``lang``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != "lang"]
    return map_texts(docs, others, "lang string", lambda: lambda text: shared.value.predict(text)[:1]).select(docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; one fifth of the documents is never learned from."""
    docs = read(spark, tables_dir, "documents")
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    found = predict_languages(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
