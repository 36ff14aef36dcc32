"""Language, quality and likelihood models: held-out accuracy, and rows that are odd."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from orewatch.llm import gated_lm, language_codes, quality_ranking

ODD = [(1, None), (2, ""), (3, " 12 !! "), (4, "a"), (5, "the " * 400000), (6, "the"), (6, "the")]


def odd_rows(spark):
    return spark.createDataFrame([(*r, 1) for r in ODD], "doc_id long, text string, score int")


def test_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    found = language_codes.document_languages(spark, sf001).join(docs, "doc_id").where("held_out AND length(text) > 40")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language_codes.train(docs)
    got = language_codes.predict_languages(odd_rows(spark), model).collect()
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {1, 2, 3} and len(got) == len(ODD)
    assert all(0 <= r.score <= 1 for r in got)
    nothing = language_codes.train(docs.where("lang IS NULL AND doc_id < 0"))
    assert nothing.predict("the") == ("und", 0.0, True)
    assert language_codes.train(docs.where("lang = 'de'")).predict("the")[0] == "de"


def test_codewords_differ_in_many_bits():
    for languages in (2, 4, 7, 8, 30):
        codes = language_codes.codewords(languages)
        apart = (codes[:, None] != codes[None]).sum(2) + 1000 * np.eye(languages)
        assert apart.min() >= codes.shape[1] // 4


def test_quality_cut_comes_from_all_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    scores = quality_ranking.score_documents(docs, quality_ranking.train(docs, labels, sample=20), labels)
    rows = scores.join(labels.where("quality IN (0, 1)"), "doc_id").select("score", "quality").collect()
    below = sum(r.score < quality_ranking.THRESHOLD for r in rows)
    assert abs(below - sum(r.quality == 0 for r in rows)) <= 2
    assert quality_ranking.score_documents(docs.limit(0), quality_ranking.train(docs.limit(0), labels), labels).count() == 0


def test_quality(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality_ranking.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    good, bad = [r.score for r in rows if r.quality == 1], [r.score for r in rows if r.quality == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.9
    docs = odd_rows(spark)
    for known in (labels, labels.limit(0)):
        got = quality_ranking.score_documents(docs, quality_ranking.train(docs, known), known).collect()
        assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)


def test_likelihood(spark, sf001):
    rows = gated_lm.document_likelihood(spark, sf001).collect()
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [b""]
             for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    counts = Counter(w for r in rows if not r.held_out for w in texts[r.doc_id])
    total = sum(counts.values())
    for row in rows:
        words = texts[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(row.base_score, expected, rel_tol=1e-9)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_few_frequent_words_keep_the_end_token(spark, monkeypatch):
    """Made-up texts in which more words than the model may carry are as frequent as documents are."""
    docs = spark.createDataFrame([(i, "a b c d e f " * 3) for i in range(5)] + [(9, "rare a")], "doc_id long, text string")
    expected = gated_lm.score_documents(docs, F.lit(True)).orderBy("doc_id").collect()
    monkeypatch.setattr(gated_lm, "FREQUENT", 4)
    got = gated_lm.score_documents(docs, F.lit(True)).orderBy("doc_id").collect()
    for a, b in zip(got, expected):
        assert (a.n_tokens, a.n_known) == (b.n_tokens, b.n_tokens) and math.isclose(a.base_score, b.base_score, rel_tol=1e-9)


def test_likelihood_of_odd_rows(spark):
    for training in (F.lit(True), F.lit(False)):
        got = gated_lm.score_documents(odd_rows(spark), training).collect()
        assert sorted(r.n_tokens for r in got) == [1, 1, 2, 2, 2, 3, 400001]
        assert all(math.isfinite(r.score) and r.score <= 0 and r.base_score <= 0 for r in got)
    assert gated_lm.score_documents(odd_rows(spark).limit(0), F.lit(True)).count() == 0


def test_likelihood_learns_from_all_documents(spark):
    """Made-up texts: the words alternate only in documents that come late in the order of their ids' hashes."""
    order = [r.id for r in spark.range(4000).orderBy(F.xxhash64("id")).collect()]
    rows = [(i, "go wait " * 20 if n >= 1500 else "go " * 20 + "wait " * 20) for n, i in enumerate(order)]
    docs = spark.createDataFrame([*rows, (-1, "go wait " * 20)], "doc_id long, text string").repartition(4)
    row = gated_lm.score_documents(docs, F.col("doc_id") >= 0).where("doc_id = -1").first()
    assert row.score > 0.5 * row.base_score


def test_slopes_match_differences():
    model = gated_lm.GatedModel(np.arange(1, 60), units=3)
    draw = np.random.default_rng(0)
    model.p = {name: draw.standard_normal(value.shape) * 0.5 for name, value in model.p.items()}
    given, wanted, state = draw.integers(0, 60, (4, 2)), draw.integers(0, 60, (4, 2)), draw.standard_normal((3, 2))
    live = np.ones((4, 2), bool)

    def loss():
        total, now = 0.0, state
        for words, targets in zip(given, wanted):
            now, _ = model.step(words, now)
            total -= model.log_probability(now, targets)[0].sum()
        return total / 8
    slopes = model._window(given, wanted, live, state)[1]
    for name, value in model.p.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), value.shape)
        value[at] += 1e-5
        above = loss()
        value[at] -= 2e-5
        assert math.isclose((above - loss()) / 2e-5, slopes[name][at], rel_tol=1e-3), name
        value[at] += 1e-5
