"""Token counts against the tokenizers library."""

import json
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from orewatch.llm.token_counts import VOCABULARY, MergeRules, TokenCounter, count_tokens, document_token_counts, whole_tokens

# Made-up strings with pieces that are hard to split or merge.
ODD = [None, "", " ", "   ", "\n\n  x", "a  b   c ", "It's WE'LL they've 12½ x²'s", "é가ﬁ  x y\u0085z\x1c\x1d\x00b ​﻿c", "🙂🙂👩‍👩‍👧 !!!???...   ",
       "<|endoftext|>a  <|endoftext|><|endoftext|> b<|endof", "  <|endoftext|>  ", "a" * 30000, "ab" * 20000 + " " * 5000 + "c",
       "=" * 4000, "日本語テスト" * 2000, "word  two " * 300000 + "'s", "x " * 1100000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def counter():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as source:
        file = json.load(source)
    rules = MergeRules(file["model"]["vocab"], [tuple(m) for m in file["model"]["merges"]])
    return TokenCounter(rules, whole_tokens(file["model"]["vocab"], rules), [t["content"] for t in file["added_tokens"]])


def test_odd_texts(library, counter):
    draw = np.random.default_rng(1)
    random = ["".join(map(chr, draw.choice([*range(9, 127), *range(160, 600), *range(0x2000, 0x2070)], 60))) for _ in range(500)]
    for text in ODD + random:
        assert counter.count(text) == len(library.encode(text or "", add_special_tokens=False).ids), repr(text)[:80]


def test_every_character(library, counter):
    """Between a letter and a digit, each character shows which class it belongs to."""
    for first in range(1, 0x110000, 64):
        block = "".join(f"a{chr(c)}1 {chr(c)} b" for c in range(first, min(first + 64, 0x110000)) if not 0xD800 <= c < 0xE000)
        assert counter.count(block) == len(library.encode(block, add_special_tokens=False).ids), hex(first)


def test_a_vocabulary_string_may_be_several_tokens():
    """Here "abc" is in the vocabulary, but "bc" is merged before "ab" could be."""
    symbols = [chr(c) for c in (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100), *range(0x100, 0x144))]
    vocabulary = {s: i for i, s in enumerate([*symbols, "bc", "ab", "abc"])}
    rules = MergeRules(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")])
    assert "abc" not in whole_tokens(vocabulary, rules) and "bc" in whole_tokens(vocabulary, rules)
    assert TokenCounter(rules, whole_tokens(vocabulary, rules), []).count("abc ab") == 4


def test_stored_documents(spark, sf001, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    expected = {}
    for doc_id, text in docs:
        count = len(library.encode(text or "", add_special_tokens=False).ids)
        expected[doc_id] = len((text or "").encode()), count, count > 1024
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in document_token_counts(spark, sf001).collect()} == expected


def test_rows_are_kept(spark):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (None, None, None), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted((r.doc_id or 0, r.n_tokens) for r in count_tokens(docs, ["doc_id"]).collect())
    assert got == [(0, 0), (1, 2), (1, 2), (3, 0)]
    assert count_tokens(docs.limit(0), ["doc_id"]).count() == 0
