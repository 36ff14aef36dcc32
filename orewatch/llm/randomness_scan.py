"""Secrets in texts: three known shapes, and strings that a battery of randomness tests finds.

Known shapes are assignments to names like ``password``, access keys and long
hexadecimal strings. For the rest, every long run of key characters is a
candidate. Its encoding is inferred from the characters in it, and three tests ask whether it could be
a uniform draw from that alphabet: chi-squared on the symbol counts, the number of runs of
character kinds (digit, lower, upper, sign), and the lag-1 serial correlation of the symbols.

Short strings pass such tests too easily, so the same three properties are also weighed against ordinary text: how often
its symbols, changes of kind and neighbouring vowels and consonants occur there. The likelihood of the string as a uniform draw, divided by
that as text, exceeds 1/p for at most a share p of ordinary strings, which gives its p-value. Within each document these
p-values, weighted by length, go through the Benjamini-Hochberg procedure,
which bounds the share of ordinary strings among those reported.

Everything is a column expression; a text is scanned where it lies, without a shuffle.

Nulls and edge cases: a null text is empty and gives zero counts and empty lists.
Positions are code points, the end exclusive. Repeated rows are scanned each. A column named
``secrets`` is overwritten; all others are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orewatch.llm.tables import read

# The known shapes, in the order in which spans at the same place are listed.
ASSIGN = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
KINDS = ["assign", "access", "hex", "random"]

CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
FALSE_DISCOVERIES = 0.001  # expected share of ordinary strings among those reported
UNIFORM_LIMIT = 3.3  # standard deviations from uniform draws at which a test fails

# Encodings in the order in which they are tried: pattern, and how many digits, lower, upper and signs a uniform draw takes from.
ENCODINGS = [
    ("^([0-9a-f]+|[0-9A-F]+)$", (10, 6, 0, 0)),
    ("^([a-z]+|[A-Z]+)$", (0, 26, 0, 0)),
    ("^([2-7a-z]+|[2-7A-Z]+)$", (6, 26, 0, 0)),
    ("^([0-9a-z]+|[0-9A-Z]+)$", (10, 26, 0, 0)),
    ("^[a-zA-Z]+$", (0, 26, 26, 0)),
    ("^[0-9a-zA-Z]+$", (10, 26, 26, 0)),
    ("", (10, 26, 26, 2)),
]
TEXT_CHANGES = 0.15  # share of neighbouring characters of different kind in ordinary names and words
# Letters among a thousand of English, French, German and Spanish text, rounded.
LETTERS = {"a": 87, "b": 14, "c": 33, "d": 46, "e": 145, "f": 13, "g": 17, "h": 32, "i": 68, "j": 4, "k": 6, "l": 45, "m": 28,
           "n": 75, "o": 63, "p": 22, "q": 6, "r": 66, "s": 72, "t": 70, "u": 43, "v": 13, "w": 11, "x": 3, "y": 8, "z": 5}
VOWELS = "aeiou"
VOWEL_AFTER = [0.35, 0.15, 0.55]  # share of vowels among letters after no letter, a vowel and a consonant


def _letter_costs() -> list[float]:
    """Negative log-probability in text of each ASCII character after no letter, a vowel and a consonant; 0 if it is no letter."""
    def cost(c: str, vowels: float) -> float:
        if c not in LETTERS:
            return 0.0
        group = [x for x in LETTERS if (x in VOWELS) == (c in VOWELS)]
        return -log((vowels if c in VOWELS else 1 - vowels) * LETTERS[c] / sum(LETTERS[x] for x in group))
    return [cost(chr(i).lower(), vowels) for vowels in VOWEL_AFTER for i in range(128)]


BLOCK = 256  # spans in a block; work on a text's spans goes block by block, so it stays near linear in their number


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once. A column that a lambda names is otherwise computed again for every element."""
    return F.transform(F.array(value), use)[0]


def running_totals(values: Column) -> Column:
    """The sum of the integers up to each one. An aggregate copies its result at every step, so totals are taken block by block."""
    def totals(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda sums, v: F.array_append(sums, F.element_at(sums, -1) + v))

    none = F.lit(0)
    blocks = F.transform(F.sequence(none, F.floor(F.size(values) / BLOCK).cast("int")), lambda i: F.slice(values, i * BLOCK + 1, F.lit(BLOCK)))
    sums = lambda blocks: F.transform(blocks, lambda block: F.aggregate(block, none, lambda total, v: total + v))
    return once(blocks, lambda blocks: once(totals(sums(blocks), none), lambda starts: F.flatten(
        F.transform(blocks, lambda block, i: F.slice(totals(block, F.get(starts, i)), 2, BLOCK)))))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs of start, stop, text and group, positions in code points."""
    found = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("text"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("group"))

    def placed(found: Column) -> Column:
        lengths = F.transform(found, lambda m: F.length(m.gap) + F.coalesce(F.length(m.text), F.lit(0)))
        return once(once(lengths, running_totals), lambda stops: F.filter(F.transform(found, lambda m, i: F.struct(
            (F.get(stops, i) - F.length(m.text)).alias("start"), F.get(stops, i).alias("stop"), m.text.alias("text"),
            m.group.alias("group"))), lambda m: m.text.isNotNull()))

    none = F.array().cast("array<struct<start:int,stop:int,text:string,group:string>>")
    return F.when(text.rlike(pattern), once(found, placed)).otherwise(none)


def _battery(text: Column) -> Column:
    """Struct of ``uniform`` (no test rejects a uniform draw) and ``p_text`` (bound on the share of ordinary strings as unlike text)."""
    def by_encoding(value: Callable[[tuple[int, ...]], float]) -> Column:
        chosen = F.lit(float(value(ENCODINGS[-1][1])))
        for pattern, sizes in ENCODINGS[-2::-1]:
            chosen = F.when(text.rlike(pattern), float(value(sizes))).otherwise(chosen)
        return chosen

    def tested(e: Column, codes: Column) -> Column:
        n = F.length(text).cast("double")
        counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.length(text) - F.length(F.replace(text, c, F.lit(""))))
        squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
        chi_squared = (squares * e.symbols / n - n - (e.symbols - 1)) / F.sqrt(2 * (e.symbols - 1))
        kinds = F.translate(text, "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-",
                            "0" * 10 + "a" * 26 + "A" * 26 + "+" * 4)
        runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1
        runs_off = (runs - (n - 1) * e.change) / F.sqrt(F.greatest((n - 1) * e.change * (1 - e.change), F.lit(1e-9)))
        mean = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c) / n
        moments = once(once(mean, lambda mean: F.transform(codes, lambda c: c - mean)), lambda centered: F.struct(
            F.aggregate(centered, F.lit(0.0), lambda total, c: total + c * c).alias("spread"),
            F.aggregate(F.zip_with(centered, F.slice(centered, 2, F.size(centered)), lambda a, b: a * F.coalesce(b, F.lit(0.0))),
                        F.lit(0.0), lambda total, c: total + c).alias("lagged")))
        serial = once(moments, lambda m: F.sqrt(n) * m.lagged / F.greatest(m.spread, F.lit(1e-9)))
        uniform = (chi_squared < UNIFORM_LIMIT) & (F.abs(runs_off) < UNIFORM_LIMIT) & (F.abs(serial) < UNIFORM_LIMIT)

        # Log-likelihood ratio of a uniform draw to text: changes of kind, then digits and letters within their kind.
        letter = F.translate(F.lower(text), "abcdefghijklmnopqrstuvwxyz0123456789+/_-",
                             "".join("1" if c in VOWELS else "2" for c in LETTERS) + "0" * 14)
        costs = F.array(*map(F.lit, _letter_costs()))
        as_text = F.aggregate(F.zip_with(codes, F.split(F.concat(F.lit("0"), F.substring(letter, F.lit(1), F.length(text) - 1)), ""),
                                         lambda c, before: F.get(costs, 128 * before.cast("int") + c)),
                              F.lit(0.0), lambda total, c: total + c)
        digits = F.length(F.regexp_replace(text, "[^0-9]", ""))
        letters = F.length(F.regexp_replace(text, "[^a-zA-Z]", ""))
        changes = F.when(e.change > 0, runs * F.log(e.change / TEXT_CHANGES) + (n - 1 - runs) * F.log((1 - e.change) / (1 - TEXT_CHANGES)))
        evidence = F.coalesce(changes, F.lit(0.0)) + digits * e.digit + letters * e.letter + as_text
        return F.struct(uniform.alias("uniform"), F.exp(-F.greatest(evidence, F.lit(0.0))).alias("p_text"))

    encoding = F.struct(
        by_encoding(sum).alias("symbols"), by_encoding(lambda sizes: 1 - sum(x * x for x in sizes) / sum(sizes) ** 2).alias("change"),
        by_encoding(lambda sizes: log(10 / (sizes[0] or 10))).alias("digit"), by_encoding(lambda sizes: -log(sizes[1])).alias("letter"))
    codes = F.transform(F.split(text, ""), F.ascii)
    return once(encoding, lambda e: once(codes, lambda codes: tested(e, codes)))


def random_strings(text: Column) -> Column:
    """Spans of candidates that look drawn at random, after false-discovery control over the text's candidates."""
    def ranked(tested: Column) -> Column:
        total = F.aggregate(tested, F.lit(0.0), lambda length, m: length + m.stop - m.start)
        # Weights average one over the candidates, so the procedure's bound holds.
        return F.array_sort(once(total, lambda total: F.transform(tested, lambda m: F.struct(
            (m.test.p_text * total / (F.size(tested) * (m.stop - m.start))).alias("p"), m.start.alias("start"),
            m.stop.alias("stop"), m.test.uniform.alias("uniform")))))

    def reported(ranked: Column) -> Column:
        within = F.filter(ranked, lambda m, i: m.p <= FALSE_DISCOVERIES * (i + 1) / F.size(ranked))
        limit = F.array_max(F.transform(within, lambda m: m.p))
        return once(limit, lambda limit: F.filter(ranked, lambda m: m.uniform & (m.p <= limit)))

    tested = F.transform(matches(text, CANDIDATE), lambda m: F.struct(
        m.start.alias("start"), m.stop.alias("stop"), _battery(m.text).alias("test")))
    return once(once(tested, ranked), reported)


def _apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    def block(i: Column) -> Column:
        return once(F.slice(others, i * BLOCK + 1, F.lit(BLOCK)), lambda part: F.struct(
            F.array_min(F.transform(part, lambda k: k.start)).alias("start"),
            F.array_max(F.transform(part, lambda k: k.stop)).alias("stop"), part.alias("spans")))

    overlap = lambda a, b: (a.start < b.stop) & (b.start < a.stop)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(others) / BLOCK).cast("int")), block)
    return once(blocks, lambda blocks: F.filter(spans, lambda s: ~F.exists(
        blocks, lambda b: F.coalesce(overlap(b, s), F.lit(False)) & F.exists(b.spans, lambda k: overlap(k, s)))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The documents with a column ``secrets``: structs of start, kind (index into KINDS) and stop, in that order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    span = lambda kind: lambda m: F.struct(m.start.alias("start"), F.lit(kind).alias("kind"), m.stop.alias("stop"))
    known = F.concat(
        F.transform(F.filter(matches(text, ASSIGN, 1), lambda m: F.length(m.group) >= 8), span(0)),
        F.transform(matches(text, ACCESS), span(1)), F.transform(matches(text, HEX), span(2)))
    random = F.transform(random_strings(text), span(3))
    return docs.withColumn("secrets", once(known, lambda known: F.array_sort(
        F.when(text.rlike(CANDIDATE), F.concat(known, _apart(random, known))).otherwise(known))))


def mask_secrets(text: Column, secrets: Column) -> Column:
    """The text with each secret, or group of overlapping ones, replaced by ``[SECRET]``."""
    def add(done: Column, block: Column) -> Column:
        stop = F.greatest(done.edge, F.array_max(F.transform(block, lambda s: s.stop)))
        masked = once(F.substring(text, done.edge + 1, stop - done.edge), lambda part: F.aggregate(
            block, F.struct(done.edge.alias("edge"), F.lit("").alias("text")),
            lambda at, s: F.struct(
                F.greatest(at.edge, s.stop).alias("edge"),
                F.when(s.start < at.edge, at.text).otherwise(F.concat(
                    at.text, F.substring(part, at.edge - done.edge + 1, s.start - at.edge), F.lit("[SECRET]"))).alias("text")),
            lambda at: at.text))
        return F.struct(stop.alias("edge"), F.concat(done.text, masked).alias("text"))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(secrets) - 1) / BLOCK).cast("int")),
                         lambda i: F.slice(secrets, i * BLOCK + 1, F.lit(BLOCK)))
    masked = F.aggregate(blocks, F.struct(F.lit(0).alias("edge"), F.lit("").alias("text")), add,
                         lambda done: F.concat(done.text, F.substring(text, done.edge + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, masked).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets of each known shape, a digest of these, and all spans."""
    found = find_secrets(read(spark, tables_dir, "documents")).select("doc_id", "secrets")
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.stop)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s.kind < 3)), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
