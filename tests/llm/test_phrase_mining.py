"""Collocations against phrases counted one by one."""

import re
from collections import Counter, defaultdict

import pytest

from orewatch.llm import phrase_mining


def by_hand(rows, least, limit):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        found = {p: c for p, c in found.items() if c >= least}
        absorbed = {p[i:i + m] for p, c in found.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if found[p[i:i + m]] <= c}
        scored = []
        for p, a in found.items():
            if len(p) > 1 and p not in absorbed:
                score, _, l, r = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, n, p.decode(), -a, l, r, total[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(result)


def found(docs, least, limit, budget=phrase_mining.BUDGET):
    counts = phrase_mining.count_phrases(docs, least, budget)
    return sorted(map(tuple, phrase_mining.collocations(counts, limit).collect()))


# Made-up texts.
ODD = [(None, "one two three. one two\tthree four"), ("en", None), ("en", ""), ("en", " . ,, \n"), ("en", "One TWO  three É é"), ("en", "one two three é é"),
       ("en", "one two three é é"), ("fr", "a b a b a b a b a b a b a"), ("fr", "a\x01 b a\x01 b a b"), ("de", "x" * 3000 + " y " + "x" * 3000 + " y"), ("und", "one two")]


@pytest.mark.parametrize("budget", [1, 3, 1000])
def test_odd_texts(spark, budget):
    docs = spark.createDataFrame([(*row, 1, "x") for row in ODD], "lang string, text string, count int, phrase string")
    assert found(docs, 2, 7, budget) == by_hand(ODD, 2, 7)


def test_blocks_overlap(spark, monkeypatch):
    """Made-up long texts cut into many blocks lose no phrase at their edges."""
    texts = [("en", "of the old mill by the river and of the new mill " * 30), ("en", "nosigns" * 50), ("en", "by the river. " * 40)]
    blocks = {size: [] for size in (64, 1 << 20)}
    for size, totals in blocks.items():
        monkeypatch.setattr(phrase_mining, "BLOCK", size)
        import pyarrow as pa
        batch = pa.RecordBatch.from_pydict({"lang": [t[0] for t in texts], "text": [t[1].encode() for t in texts]})
        counter = Counter()
        for lang, data, own in phrase_mining._blocks(iter([batch])):
            block = phrase_mining.Block(lang, data)
            for size_, (open_, _) in enumerate(block.phrases([], phrase_mining.LONGEST), 1):
                counter.update(block.phrase(i, size_) for i in range(len(open_)) if open_[i] and block.starts[i] < own)
        totals.append(counter)
    assert blocks[64] == blocks[1 << 20]


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert found(docs, 20, 300) == by_hand([(r.lang, r.text) for r in docs.collect()], 20, 300)


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "lang string, text string"), 1, 5) == []
