"""Document quality by Bradley-Terry ranking of preference pairs.

Every pair of a good and a bad document says which one is preferred. The
probability of a preference is the logistic function of the difference of two scores, and a
score is a weighted sum of features of the text, so the weights are learned by logistic
loss on feature differences. The cut between good and bad is a quantile of the scores of all labelled
documents: the one that leaves their share of bad documents below it. Scores are
reported between 0 and 1 with that cut at ``THRESHOLD``.

The weights are learned from at most ``SAMPLE`` documents of each label.

Nulls and edge cases: a null text is empty; an empty text has its own feature and gets a
score like any other. Documents without a quality label, or labelled but missing, are not
learned from. If either label is missing, every score is the threshold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orewatch.llm.tables import id_bucket, map_texts, materialize, read, sample_per_group

SAMPLE = 3000
PAIRS = 40_000
THRESHOLD = 0.7
HASHED = 512
BLOCK = 1 << 20


def text_features(text: str | None) -> np.ndarray:
    """Shares of character kinds, repetition of words and lines, and hashed pairs of neighbouring bytes."""
    raw = (text or "").encode()
    singles, pairs = np.zeros(256), np.zeros(HASHED)
    for first in range(0, len(raw), BLOCK):
        part = np.frombuffer(raw, np.uint8, min(BLOCK, len(raw) - first), first)
        singles += np.bincount(part, minlength=256)
        mixed = (part[:-1].astype(np.uint32) * 257 + part[1:]) * np.uint32(2654435761)
        pairs += np.bincount(mixed >> np.uint32(23), minlength=HASHED)
    words, lines = raw.split(), raw.split(b"\n")
    size, n = max(len(raw), 1), max(len(words), 1)
    upper, lower = singles[65:91].sum() / size, singles[97:123].sum() / size
    digits, spaces = singles[48:58].sum() / size, (singles[32] + singles[9:14].sum()) / size
    marks = singles[33:127].sum() / size - upper - lower - digits
    repeats = 1 - len(set(words)) / n
    measures = np.array([
        upper, digits, spaces, marks, singles[128:].sum() / size, singles[33:48].max() / size,
        repeats, repeats / np.log(n + 2), 1 - len(set(lines)) / len(lines), len(raw) / n / 10,
        np.log1p(len(words)) / 10, float(not words), float(len(words) < 5)])
    return np.concatenate([measures, np.sqrt(np.abs(measures)), np.sqrt(pairs / max(pairs.sum(), 1))]).astype(np.float32)


class PairwiseRanking:
    """Feature weights learned from preferences between good and bad documents."""

    def __init__(self, good: np.ndarray, bad: np.ndarray, steps: int = 400):
        self.weights = np.zeros(2 * 13 + HASHED, np.float32)
        if not len(good) or not len(bad):
            return
        spread = np.concatenate([good, bad]).std(0) + 0.01
        draw = np.random.default_rng(0)
        better, worse = draw.integers(0, len(good), PAIRS), draw.integers(0, len(bad), PAIRS)
        good, bad, speed = good / spread, bad / spread, np.zeros_like(self.weights)
        for _ in range(steps):
            lost = 1 / (1 + np.exp(np.clip((good @ self.weights)[better] - (bad @ self.weights)[worse], -30, 30)))
            pull = (np.bincount(better, lost, len(good)) @ good - np.bincount(worse, lost, len(bad)) @ bad) / PAIRS
            speed = 0.9 * speed + pull - 1e-3 * self.weights
            self.weights = (self.weights + 0.02 * speed).astype(np.float32)
        self.weights /= spread

    def score(self, text: str | None) -> float:
        return float(text_features(text) @ self.weights)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> PairwiseRanking:
    """Learn from at most ``sample`` documents of either quality; labels are (doc_id, quality)."""
    labels = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    chosen = sample_per_group(labels, "doc_id", "quality", sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = map_texts(rows, ["doc_id", "quality"], "features binary",
                      lambda: lambda text: (text_features(text).tobytes(),)).toArrow().sort_by("doc_id")
    features = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32).reshape(-1, 2 * 13 + HASHED)
    quality = np.array(table["quality"].to_pylist(), int)
    return PairwiseRanking(features[quality == 1], features[quality == 0])


def score_documents(docs: DataFrame, model: PairwiseRanking, labels: DataFrame) -> DataFrame:
    """Score every document between 0 and 1. The cut comes from the scores of all documents in ``labels``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = materialize(map_texts(docs, ["doc_id"], "raw double", lambda: lambda text: (shared.value.score(text),)))
    known = materialize(scored.join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id"))
    bad_share = known.agg(F.avg(1 - F.col("quality"))).first()[0] or 0.0
    cut = known.agg(F.percentile_approx("raw", bad_share, 100_000)).first()[0] or 0.0
    above = F.greatest(F.least(F.col("raw") - cut + float(np.log(THRESHOLD / (1 - THRESHOLD))), F.lit(30.0)), F.lit(-30.0))
    # At the cut itself rounding must not decide.
    return scored.select("doc_id", F.when(F.col("raw") == cut, THRESHOLD).otherwise(1 / (1 + F.exp(-above))).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; one quarter of the labels is never learned from."""
    held_out = id_bucket(F.col("doc_id"), 4) == 2
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    labels = labels.where(~held_out)
    scored = score_documents(docs, train(docs, labels), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
