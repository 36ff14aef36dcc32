"""Byte-pair encoding by a deterministic automaton over tokens.

States stand for the token emitted last, arcs for the token emitted next. At first
any base symbol may follow any other. Then each merge (u, v) -> w, in order, adds
its gadget: a new state w, entered wherever u could be entered and left wherever v
could be left, while the arcs u-v that w replaces are cut. What remains are exactly the
token sequences that the merge rules produce, so a word has one accepted path, and so has
each of its beginnings: encoding follows that path over the word's symbols, and
decoding emits the labels of the arcs.

The arcs that a gadget cuts run from all states that end in u to all arcs that begin
with v, as far as they were added later. Numbered by the order in which tokens grow
out of each other, both are intervals. Each state therefore keeps a short sorted
list of intervals of forbidden arcs, and a transition is one binary search.

Nulls and edge cases: a null text is empty and has no tokens. Texts of any length are
worked through in blocks that end at white space. Strings of special tokens inside a text
become these tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from bisect import bisect_right
from hashlib import sha256

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from orewatch.llm.tables import map_texts, read

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 1 << 17  # per worker; only speeds up, rarer words are encoded anew
BLOCK = 1 << 20


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class MergeAutomaton:
    """Compiled merge rules; ``suffix`` marks symbols at the end of a word."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        size = max(vocabulary.values(), default=-1) + 1
        rules = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) if not suffix or not u.endswith(suffix) else None
                 for u, v in merges]
        rules = [rule for rule in rules if rule]
        # Tokens grow from their left and from their right part. From the last merge to the
        # first, ``grown`` counts the tokens that grew out of each token so far.
        grown_left, grown_right = [0] * size, [0] * size
        after_left, after_right = [0] * size, [0] * size
        cut_states, cut_arcs = [0] * len(rules), [0] * len(rules)
        for k in range(len(rules) - 1, -1, -1):
            u, v, w = rules[k]
            cut_states[k] = 1 + grown_right[u]
            after_left[w], after_right[w] = 1 + grown_left[u], 1 + grown_right[v]
            grown_left[u] += 1 + grown_left[w]
            cut_arcs[k] = 1 + grown_left[v]  # for u = v this includes w: of three equal symbols, the first two merge
            grown_right[v] += 1 + grown_right[w]
        made = {w for _, _, w in rules}
        arc, state, next_arc, next_state = [0] * size, [0] * size, 0, 0
        for token in range(size):
            if token not in made:
                arc[token], next_arc = next_arc, next_arc + 1 + grown_left[token]
                state[token], next_state = next_state, next_state + 1 + grown_right[token]
        for u, v, w in rules:
            arc[w], state[w] = arc[u] + after_left[w], state[v] + after_right[w]
        cut_by = self._tabulate(rules, state, arc, np.array(cut_states, int), np.array(cut_arcs, int), next_state)
        unreachable: set[int] = set()  # tokens whose parts can't meet, as earlier merges cut the arc between them
        for k, (u, v, w) in enumerate(rules):
            cut = bisect_right(self.low, arc[v], self.rows[state[u]], self.rows[state[u] + 1]) - 1
            if cut_by[cut] != k or u in unreachable or v in unreachable:
                unreachable.add(w)
        self.labels = {number: label for label, number in vocabulary.items()}
        self.inner: dict[str, tuple[int, int, int] | None] = {}  # None: only the beginning of a token
        self.final: dict[str, tuple[int, int, int]] = {}
        for label, number in vocabulary.items():
            entry = (number, arc[number], state[number])
            if number in unreachable:
                continue
            if suffix and label.endswith(suffix):
                self.final[label[:-len(suffix)]] = entry
            else:
                self.inner[label] = entry
        if not suffix:
            self.final = {label: entry for label, entry in self.inner.items()}
        for label in [*self.inner, *self.final]:
            for end in range(1, len(label) + 1):
                self.inner.setdefault(label[:end], None)

    def _tabulate(self, rules, state, arc, cut_states, cut_arcs, states) -> np.ndarray:
        """Tabulate sorted, disjoint intervals of forbidden arcs for each state; return which rule cut each."""
        first = np.array([state[u] for u, _, _ in rules], int)
        low = np.array([arc[v] for _, v, _ in rules], int)
        rule = np.repeat(np.arange(len(rules)), cut_states)
        row = first[rule] + np.arange(len(rule)) - np.repeat(np.cumsum(cut_states) - cut_states, cut_states)
        low, high = low[rule], (low + cut_arcs)[rule]
        order = np.lexsort((rule, -high, low, row))
        rule, row, low, high = rule[order], row[order], low[order], high[order]
        span = int(high.max(initial=0)) + 1
        reach = np.maximum.accumulate(row * span + high)
        fresh = np.concatenate([[True], row[1:] * span + high[1:] > reach[:-1]])[:len(row)]  # else inside an earlier one
        self.low, self.high = array("i", low[fresh].tolist()), array("i", high[fresh].tolist())
        self.rows = array("i", np.searchsorted(row[fresh], np.arange(states + 1)).tolist())
        return rule[fresh]

    def encode(self, symbols: str) -> list[int]:
        """Token ids of one word, given as its symbols."""
        length = len(symbols)
        paths: list = [None] * (length + 1)  # at each position: last token, its state, where it began
        paths[0] = (-1, -1, 0)
        low, high, rows, inner = self.low, self.high, self.rows, self.inner
        open_ends = [0]  # positions reached but not left yet, the furthest on top
        while length and paths[length] is None:
            begin = open_ends.pop()
            state = paths[begin][1]
            left, right = (rows[state], rows[state + 1]) if begin else (0, 0)
            for end in range(begin + 1, length + 1):
                label = symbols[begin:end]
                entry = inner.get(label, 0)
                if entry == 0:
                    break
                if end == length:
                    entry = self.final.get(label)
                if entry and paths[end] is None:
                    cut = bisect_right(low, entry[1], left, right) - 1
                    if cut < left or entry[1] >= high[cut]:
                        paths[end] = (entry[0], entry[2], begin)
                        open_ends.append(end)
        ids, at = [], length
        while at:
            token, _, at = paths[at]
            ids.append(token)
        return ids[::-1]

    def decode(self, ids) -> str:
        """The labels of the arcs taken, one after the other."""
        return " ".join([self.labels[i] for i in ids])


class WordTokenizer:
    """Normalization, word splitting and special tokens of a tokenizer file around its automaton."""

    def __init__(self, text: str):
        file = json.loads(text)
        model = file["model"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.automaton.labels.update({number: label for label, number in self.special.items()})
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.words = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = dict(enumerate(byte_symbols()))
        self.known: dict[str, tuple[bytes, str]] = {}

    def _word(self, word: str) -> tuple[bytes, str]:
        """Ids of a word as little-endian numbers, and their decoded labels."""
        ids = self.automaton.encode(word.encode().decode("latin-1").translate(self.symbols))
        found = np.array(ids, "<u4").tobytes(), self.automaton.decode(ids)
        if len(self.known) < CACHED_WORDS:
            self.known[word] = found
        return found

    def _plain(self, text: str):
        """Encoded words of a text without special tokens."""
        if not text.isascii():
            # A sigma at the end of a word is lower-cased like any other.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        known, word, begin = self.known, self._word, 0
        while begin < len(text):
            end = text.find(" ", begin + BLOCK)
            end = len(text) if end < 0 else end
            yield [known.get(w) or word(w) for w in self.words.findall(text, begin, end)]
            begin = end

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """All token ids as little-endian unsigned 32-bit numbers, and the text decoded from them."""
        text, ids, labels, begin = text or "", [], [], 0
        for special in [*self.specials.finditer(text), None]:
            for words in self._plain(text[begin:special.start() if special else len(text)]):
                ids += [w[0] for w in words]
                labels += [w[1] for w in words]
            if special:
                ids.append(np.array([self.special[special[0]]], "<u4").tobytes())
                labels.append(self.automaton.decode([self.special[special[0]]]))
                begin = special.end()
        return b"".join(ids), " ".join(labels)


def _tokenizer(folder: str | None, name: str) -> str:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, folder: str | None = None, name: str = VOCABULARY) -> DataFrame:
    """Per document, its token ids. The vocabulary file is read once, where the job is started."""
    shared = docs.sparkSession.sparkContext.broadcast(_tokenizer(folder, name))

    def start():
        encode = WordTokenizer(shared.value).encode
        return lambda text: (np.frombuffer(encode(text)[0], "<i4"),)
    return map_texts(docs, ["doc_id"], "token_ids array<int>", start)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the text decoded from them."""
    shared = spark.sparkContext.broadcast(_tokenizer(None, VOCABULARY))

    def start():
        encode = WordTokenizer(shared.value).encode

        def digests(text):
            ids, decoded = encode(text)
            return len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded.encode()).hexdigest()
        return digests
    return map_texts(read(spark, tables_dir, "documents"), ["doc_id"],
                     "n_tokens long, ids_sha256 string, decoded_sha256 string", start)
