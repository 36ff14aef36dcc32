"""Number of tokens of each text under a byte-level BPE vocabulary, without building the tokens.

Texts are first split into short pieces: words, numbers, signs, spaces. Most of them are strings of
the vocabulary, but that alone doesn't make such a piece one token: the merge rules might never
put it together. So the rules are applied once to every string of the vocabulary. Those that end
as one token are proven to count 1 wherever they occur as a piece, and only other pieces are merged.

Nulls and edge cases: a null text is empty and has no tokens. Strings of special tokens inside a
text count as these tokens. Texts of any length are split in blocks; a piece of any length is
merged in little more than linear time. Repeated rows are counted each. Other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orewatch.llm.bpe_automaton import byte_symbols
from orewatch.llm.tables import map_texts, read

VOCABULARY = "byte_bpe_50k.json"
CACHED_PIECES = 1 << 18  # per worker; only speeds up
BLOCK = 1 << 20
SPACES = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACES + r"\p{L}\p{N}]+"
          r"|[" + SPACES + r"]+(?![^" + SPACES + r"])|[" + SPACES + r"]+")


class MergeRules:
    """Ranks of the merge rules of a vocabulary, by token numbers."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.rules = {(vocabulary[u], vocabulary[v]): (rank, vocabulary[u + v]) for rank, (u, v) in enumerate(merges)}
        self.bytes = [vocabulary[symbol] for symbol in byte_symbols()]

    def merge(self, data: bytes) -> list[int]:
        """Tokens of one piece: the rule of lowest rank is applied first, and from the left."""
        tokens: list = [self.bytes[byte] for byte in data]
        after, before, rules = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1)), self.rules
        waiting = [(*rule, i) for i, pair in enumerate(zip(tokens, tokens[1:])) if (rule := rules.get(pair))]
        heapify(waiting)
        while waiting:
            rank, made, i = heappop(waiting)
            j = after[i]
            if tokens[i] is None or j >= len(tokens) or rules.get((tokens[i], tokens[j])) != (rank, made):
                continue  # one of the two was merged since
            tokens[i], tokens[j], after[i] = made, None, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
                if rule := rules.get((made, tokens[after[i]])):
                    heappush(waiting, (*rule, i))
            if before[i] >= 0 and (rule := rules.get((tokens[before[i]], made))):
                heappush(waiting, (*rule, before[i]))
        return [token for token in tokens if token is not None]


def whole_tokens(vocabulary: dict[str, int], rules: MergeRules) -> list[str]:
    """The strings of the vocabulary that the merge rules turn into one token. Parts of characters are no strings."""
    to_byte, found = {symbol: byte for byte, symbol in enumerate(byte_symbols())}, []
    for label, number in vocabulary.items():
        data = bytes(map(to_byte.__getitem__, label))
        if rules.merge(data) == [number]:
            try:
                found.append(data.decode())
            except UnicodeDecodeError:
                continue
    return found


class TokenCounter(dict):
    """Numbers of tokens by piece: 1 for whole tokens, and merged when first asked for else."""

    def __init__(self, rules: MergeRules, whole: list[str], special: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.rules, self.room = rules, len(whole) + CACHED_PIECES
        self.pieces = regex.compile(PIECES)
        self.specials = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.cut = regex.compile(f"(?<=[^{SPACES}]) (?=[^{SPACES}])")  # a piece always ends before such a space

    def __missing__(self, piece: str) -> int:
        count = len(self.rules.merge(piece.encode()))
        if len(self) < self.room and len(piece) < 100:
            self[piece] = count
        return count

    def count(self, text: str | None) -> int:
        total, begin, text = 0, 0, text or ""
        for special in [*self.specials.finditer(text), None]:
            end = special.start() if special else len(text)
            part = text[begin:end] if begin or special else text
            at = 0
            while at < len(part):
                cut = self.cut.search(part, at + BLOCK) if len(part) - at > BLOCK else None
                stop = cut.start() if cut else len(part)
                total += sum(map(self.__getitem__, self.pieces.findall(part, at, stop)))
                at = stop
            if special:
                total, begin = total + 1, special.end()
        return total


def count_tokens(docs: DataFrame, keys: list[str], folder: str | None = None, name: str = VOCABULARY) -> DataFrame:
    """The key columns of each row, and the number of tokens of its text.

    The vocabulary file is read, and its whole tokens are proven, once, where the job is started.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        file = json.load(source)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in file["model"]["merges"]]
    rules = MergeRules(file["model"]["vocab"], merges)
    parts = rules, whole_tokens(file["model"]["vocab"], rules), [token["content"] for token in file["added_tokens"]]
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    def start():
        count = TokenCounter(*shared.value).count
        return lambda text: (count(text),)
    return map_texts(docs, keys, "n_tokens long", start)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = read(spark, tables_dir, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return count_tokens(docs, ["doc_id", "n_bytes"]).withColumn("over_limit", F.col("n_tokens") > 1024)
