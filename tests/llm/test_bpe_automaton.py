"""The merge automaton against direct application of merge rules and the tokenizers library."""

import os
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from orewatch.llm.bpe_automaton import VOCABULARY, MergeAutomaton, WordTokenizer, document_tokens, encode_documents


def apply_merges(symbols, merges):
    parts = list(symbols)
    for u, v in merges:
        i = 0
        while i + 1 < len(parts):
            if (parts[i], parts[i + 1]) == (u, v):
                parts[i:i + 2] = [u + v]
            i += 1
    return parts


@pytest.mark.parametrize("merges", [
    [("a", "a"), ("aa", "a"), ("b", "a")], [("a", "a"), ("aa", "aa"), ("aa", "b"), ("a", "b"), ("aaaa", "aa")],
    [("a", "b"), ("b", "a"), ("ab", "a"), ("ba", "ba"), ("ab", "aba")], []])
def test_every_short_word_has_the_tokens_of_the_merge_rules(merges):
    vocabulary = {s: i for i, s in enumerate(["a", "b", *[u + v for u, v in merges]])}
    automaton = MergeAutomaton(vocabulary, merges)
    for length in range(10):
        for word in map("".join, product("ab", repeat=length)):
            ids = automaton.encode(word)
            assert [automaton.labels[i] for i in ids] == apply_merges(word, merges), word
            assert automaton.decode(ids).replace(" ", "") == word


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


# Made-up strings with characters that are hard to normalize or split.
ODD = [None, "", "  \t\n", "It's WE'LL they've 12½ x²", "ΟΔΟΣ ΣΑΣ İstanbul ẞ", "éà 가 ﬁ  x y\u0085z",
       "<|endoftext|>a <|startoftext|><|endoftext|> b<|endof", "日本語 テスト 🙂🙂👩‍👩‍👧 !!!???...", "aaaaaaaaaaaaaaaaaaaaaaaa hahahahahaha",
       "x" * 3000, "\x1c\x1d a\x00b ​﻿c", "word " * 300000 + "'s"]


def test_matches_the_library_on_odd_texts(library):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    rng = np.random.default_rng(1)
    random = ["".join(map(chr, rng.choice([*range(32, 127), *range(192, 600)], 60))) for _ in range(300)]
    for text in ODD + random:
        ids, decoded = tokenizer.encode(text)
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text)[:80]
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_stored_documents(spark, sf001, library):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    expected = {}
    for doc_id, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc_id] = (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                            sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in document_tokens(spark, sf001).collect()} == expected


def test_rows_are_kept(spark, library):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (None, None, None), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = sorted((r.doc_id or 0, r.token_ids) for r in encode_documents(docs).collect())
    assert got == [(0, []), (1, library.encode("one two").ids), (1, library.encode("one two").ids), (3, [])]
    assert encode_documents(docs.limit(0)).count() == 0
