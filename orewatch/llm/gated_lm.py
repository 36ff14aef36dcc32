"""Log-likelihood of whole documents under a gated recurrent language model.

Words are counted over all training documents. The most frequent ones, dealt into classes by
rank, are the model's vocabulary; a word is predicted as its class, then as a member of it. All
other words share one entry, and are told apart by their counts, so every word has a
probability. The network is trained in numpy by backpropagation through windows of a few words; its
state is carried from window to window, in training and in scoring, so a document is scored as one
sequence, whatever its length.

Every training document is learned from once. They are dealt into a few rounds of growing size; in each,
all partitions train side by side from the same weights, and the mean of theirs starts the next.

Scoring runs in Arrow batches, many documents at a time. Counts of frequent words travel with the
model (at most ``FREQUENT`` of them); those of rarer words are joined by word.

Nulls and edge cases: a null text is empty and consists of the end token. Repeated rows are scored
each. Without training documents, the base score is 0 and the model gives every word the same odds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orewatch.llm.tables import ascii_lower, id_bucket, materialize, read

END = ""  # no word is empty
ROUNDS = [1, 4, 16]  # ends of the rounds, in sixteenths of the training documents
PIECE = 1024  # weights averaged at once
FREQUENT = 1 << 17
UNITS = 16
CLASSES = 32
MEMBERS = 32  # of each class
WINDOW = 16
STREAMS = 512
LENGTH = 1 << 12  # words of a stream, fewer in small chunks
STEP = 1 << 15  # words scored at once


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(0))
    x /= x.sum(0)
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class GatedModel:
    """A gated recurrent unit over word numbers below CLASSES * MEMBERS, with a class-factored softmax.

    Arrays have a row for each unit or symbol and a column for each word, so numpy works along many words at once.
    """

    def __init__(self, counts: np.ndarray, units: int = UNITS):
        draw = np.random.default_rng(0)
        small = lambda *shape: (0.1 * draw.standard_normal(shape)).astype(np.float32)
        share = np.log(np.pad(counts, (0, CLASSES * MEMBERS - len(counts))) + 0.5).reshape(CLASSES, MEMBERS, 1)
        # Biases start at the words' frequencies, so the untrained model is a unigram model.
        self.p = {"input": small(3 * units, CLASSES * MEMBERS), "state": small(3 * units, units), "gates": small(3 * units, 1),
                  "class": 0 * small(CLASSES, units), "class_bias": np.log(np.exp(share).sum(1)).astype(np.float32),
                  "member": 0 * small(CLASSES, MEMBERS, units), "member_bias": share.astype(np.float32)}
        self.units = units

    def weights(self) -> np.ndarray:
        return np.concatenate([value.ravel() for value in self.p.values()])

    def with_weights(self, weights: np.ndarray) -> GatedModel:
        """A model of the same shape with its own copy of the weights."""
        model, parts = copy(self), np.split(weights.astype(np.float32), np.cumsum([value.size for value in self.p.values()])[:-1])
        model.p = {name: part.reshape(value.shape) for (name, value), part in zip(self.p.items(), parts)}
        return model

    def step(self, words: np.ndarray, state: np.ndarray) -> tuple:
        """The next state, and what backpropagation needs. An end token clears the state it meets."""
        h = self.units
        state = state * (words > 0)
        given = np.take(self.p["input"], words, 1)
        given += self.p["gates"]
        recurrent = self.p["state"] @ state
        gates = _sigmoid(given[:2 * h] + recurrent[:2 * h])
        keep, reset = gates[:h], gates[h:]
        fresh = np.tanh(given[2 * h:] + reset * recurrent[2 * h:])
        return fresh + keep * (state - fresh), (words, state, keep, reset, fresh, recurrent[2 * h:])

    def log_probability(self, states: np.ndarray, words: np.ndarray, slopes: dict | None = None):
        """Natural log-probability of each word after its state; fills ``slopes`` of the loss and returns the states' ones."""
        # Words of a class lie side by side, which the 16-bit sort does fast.
        order = np.argsort((words // MEMBERS).astype(np.int16), kind="stable")
        (group, member), states, at = np.divmod(words[order], MEMBERS), np.take(states, order, 1), np.arange(len(words))
        edges = np.searchsorted(group, np.arange(CLASSES + 1))
        chance = _softmax(self.p["class"] @ states + self.p["class_bias"])
        logs, back = np.log(chance[group, at]), None
        if slopes is not None:
            chance[group, at] -= 1
            slopes["class"], slopes["class_bias"] = chance @ states.T, chance.sum(1, keepdims=True)
            back = self.p["class"].T @ chance
        for c in np.flatnonzero(np.diff(edges)):
            part = slice(edges[c], edges[c + 1])
            chance, own = _softmax(self.p["member"][c] @ states[:, part] + self.p["member_bias"][c]), (member[part], at[:edges[c + 1] - edges[c]])
            logs[part] += np.log(chance[own])
            if slopes is not None:
                chance[own] -= 1
                slopes["member"][c], slopes["member_bias"][c] = chance @ states[:, part].T, chance.sum(1, keepdims=True)
                back[:, part] += self.p["member"][c].T @ chance
        places = np.empty_like(order)
        places[order] = at
        return logs[places], None if back is None else np.take(back, places, 1)

    def _window(self, given: np.ndarray, wanted: np.ndarray, live: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, dict]:
        """State after a window and the slopes of its mean loss, by truncated backpropagation through time."""
        steps, states = [], []
        for words in given:
            state, kept = self.step(words, state)
            steps.append(kept)
            states.append(state)
        slopes = {name: np.zeros_like(value) for name, value in self.p.items()}
        back, live = np.zeros((self.units, live.size), np.float32), np.flatnonzero(live)
        back[:, live] = self.log_probability(np.concatenate(states, 1)[:, live], wanted.ravel()[live], slopes)[1]
        later, inputs, turned = np.zeros_like(state), [], []
        for (words, before, keep, reset, fresh, recurrent), own in zip(steps[::-1], np.split(back, len(steps), 1)[::-1]):
            later = later + own
            d_fresh = later * (1 - keep) * (1 - fresh * fresh)
            d_keep = later * (before - fresh) * keep * (1 - keep)
            d_reset = d_fresh * recurrent * reset * (1 - reset)
            inputs.append(np.concatenate([d_keep, d_reset, d_fresh]))
            turned.append(np.concatenate([d_keep, d_reset, d_fresh * reset]))
            later = (later * keep + self.p["state"].T @ turned[-1]) * (words > 0)
        slopes["state"] += np.concatenate(turned, 1) @ np.concatenate([kept[1] for kept in steps[::-1]], 1).T
        words, inputs = given[::-1].ravel(), np.concatenate(inputs, 1)
        slopes["gates"] += inputs.sum(1, keepdims=True)
        order = np.argsort(words.astype(np.int16), kind="stable")
        firsts = np.flatnonzero(np.diff(words[order], prepend=-1))
        slopes["input"][:, words[order][firsts]] = np.add.reduceat(np.take(inputs, order, 1), firsts, 1)
        return state, {name: value / max(len(live), 1) for name, value in slopes.items()}

    def fit(self, chunks: Iterable[np.ndarray], rate: float = 0.01) -> GatedModel:
        """Train in one pass on chunks of documents given as word numbers, each document ended by the end token (number 0)."""
        mean = {name: np.zeros_like(value) for name, value in self.p.items()}
        square, count = {name: np.zeros_like(value) for name, value in self.p.items()}, 0
        for words in chunks:
            # Equal parts of the chunk are read side by side.
            streams = min(STREAMS, -(-len(words) // LENGTH))
            steps = -(-len(words) // streams)
            flat = np.pad(words.astype(int), (1, streams * steps - len(words)))
            given, wanted = (part.reshape(streams, steps).T for part in (flat[:-1], flat[1:]))
            live = (np.arange(streams * steps) < len(words)).reshape(streams, steps).T
            state = np.zeros((self.units, streams), np.float32)
            for first in range(0, steps, WINDOW):
                part = slice(first, first + WINDOW)
                state, slopes = self._window(given[part], wanted[part], live[part], state)
                count += 1
                for name, slope in slopes.items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.01 * (slope ** 2 - square[name])
                    self.p[name] -= rate * (mean[name] / (1 - 0.9 ** count)) / (np.sqrt(square[name] / (1 - 0.99 ** count)) + 1e-6)
        return self

    def score(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log-probability of each document; ``words`` holds their word numbers one after the other."""
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        totals = np.zeros(len(lengths))
        state = np.zeros((self.units, len(lengths)), np.float32)
        given, at, count, held, wanted, owner = np.zeros(len(lengths), int), 0, 0, [], [], []
        while len(sizes) and at < sizes[0]:
            live = int(np.searchsorted(-sizes, -at))  # longest first, so those not yet at their end lead
            state, _ = self.step(given[:live], state[:, :live])
            given = words[starts[:live] + at]
            held.append(state)
            wanted.append(given)
            owner.append(order[:live])
            at, count = at + 1, count + live
            if count >= STEP or at == sizes[0]:
                chance, _ = self.log_probability(np.concatenate(held, 1), np.concatenate(wanted))
                totals += np.bincount(np.concatenate(owner), chance, len(totals))
                count, held, wanted, owner = 0, [], [], []
        return totals


def words_of(text: Column) -> Column:
    """Words between white space, then the end token."""
    words = F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    return F.array_append(words, F.lit(END))


def count_words(docs: DataFrame) -> DataFrame:
    return docs.select(F.explode(words_of(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("count"))


def _frequent(counts: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """At most FREQUENT words with their counts, most frequent first: all above some count. The end token isn't among them."""
    counts = counts.where(F.col("word") != END)
    level = F.floor(8 * F.log2("count"))
    room, lowest = FREQUENT, 1 << 30
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect():
        if row.n > room:
            break
        room, lowest = room - row.n, row.level
    table = counts.where(level >= lowest).toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    return [word.encode() for word in table["word"].to_pylist()], np.array(table["count"].to_pylist(), int)


class Scorer:
    """The trained model with the counts of frequent words."""

    def __init__(self, words: list[bytes], counts: np.ndarray, ends: int, total: int, distinct: int):
        """Word number 0 is the end token, 1 stands for all words outside the model's vocabulary."""
        ranked = list(zip(words, counts.tolist()))
        inside = ranked[:CLASSES * MEMBERS - 2]
        self.place = {word: i for i, (word, _) in enumerate([(b"", ends), (None, 0), *ranked])}
        rest = total - ends - sum(c for _, c in inside)
        self.inside = len(inside) + 2
        self.log_count = np.log10(np.array([ends, 0, *(c for _, c in ranked)]) + 1)
        self.base = np.log10(total + distinct + 1)
        self.rest = np.log10(rest + max(distinct - len(inside) - 1, 0) + 1)
        self.model = GatedModel(np.array([ends, rest, *(c for _, c in inside)]))

    def numbers(self, text: str | None) -> tuple[np.ndarray, list[bytes]]:
        """Places of the words among the frequent ones, 1 if not there, with the end; and the words not there."""
        words = (text or "").encode().lower().split()  # on bytes, both touch only ASCII
        place = self.place
        places = np.array([*[place.get(word, 1) for word in words], 0])
        return places, [words[i] for i in np.flatnonzero(places == 1)]

    def inputs(self, places: np.ndarray) -> np.ndarray:
        return np.where(places < self.inside, places, 1)


def _trained(docs: DataFrame, shared: Broadcast[Scorer], weights: np.ndarray) -> np.ndarray:
    """The mean of the weights after training on each partition, by its number of words."""
    start = docs.sparkSession.sparkContext.broadcast(weights)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, sizes = shared.value, []

        def chunks() -> Iterator[np.ndarray]:
            for batch in batches:
                if batch.num_rows:
                    words = np.concatenate([scorer.inputs(scorer.numbers(text.as_py())[0]).astype(np.int16) for text in batch.column(0)])
                    sizes.append(len(words))
                    yield words
        learned = scorer.model.with_weights(start.value).fit(chunks()).weights()
        if sizes:
            pieces = [learned[i:i + PIECE].tobytes() for i in range(0, len(learned), PIECE)]
            yield pa.RecordBatch.from_pydict({"piece": pa.array(range(len(pieces)), pa.int32()), "words": [float(sum(sizes))] * len(pieces),
                                              "weights": pieces})

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for piece, words, values in zip(*[column.to_pylist() for column in batch.columns]):
                total = totals.setdefault(piece, [0.0, 0.0])
                total[0] += words
                total[1] = total[1] + words * np.frombuffer(values, np.float32).astype(float)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(totals, pa.int32()), "weights": pa.array(
            [(values / words).astype(np.float32).tobytes() for words, values in totals.values()], pa.binary())})

    parts = docs.select("text").mapInArrow(learn, "piece int, words double, weights binary")
    means = parts.repartition(8, "piece").mapInArrow(average, "piece int, weights binary").toArrow().sort_by("piece")
    return np.frombuffer(b"".join(means["weights"].to_pylist()), np.float32) if means.num_rows else weights


def train(docs: DataFrame, counts: DataFrame, total: int, distinct: int) -> Scorer:
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    scorer = Scorer(*_frequent(counts), ends, total, distinct)
    shared, weights = docs.sparkSession.sparkContext.broadcast(scorer), scorer.model.weights()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS[-1]))
    for first, end in zip([0, *ROUNDS], ROUNDS):
        weights = _trained(docs.where((place >= first) & (place < end)), shared, weights)
    scorer.model = scorer.model.with_weights(weights)
    return scorer


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Per document: n_tokens, n_known, train_tokens, base_score by word counts, and the model's score (log10)."""
    learned = docs.where(training)
    counts = materialize(count_words(learned))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    shared = docs.sparkSession.sparkContext.broadcast(train(learned, counts, total, distinct))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            places, rare = zip(*[scorer.numbers(text.as_py()) for text in batch.column(2)])
            lengths = np.array([len(p) for p in places])
            flat = np.concatenate(places)
            inputs, owner = scorer.inputs(flat), np.repeat(np.arange(len(lengths)), lengths)
            logs = np.bincount(owner, scorer.log_count[flat], len(lengths))
            outside = inputs == 1
            score = (scorer.model.score(inputs, lengths) / np.log(10)
                     + np.bincount(owner, outside * (scorer.log_count[flat] - scorer.rest), len(lengths)))
            known = np.bincount(owner, scorer.log_count[flat] > 0, len(lengths)).astype(int)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(lengths), pa.array(known), pa.array(logs - lengths * scorer.base), pa.array(score),
                 pa.array([[w.decode() for w in words] for words in rare], pa.list_(pa.string()))],
                names=["row_id", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    scored = (docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
              .mapInArrow(run, "row_id long, doc_id long, n_tokens long, n_known long, base_score double, score double, "
                               "rare array<string>"))
    # The first row of a document carries what is known of it; each further one adds the count of a rare word.
    parts = ["n_tokens", "n_known", "base_score", "score"]
    rows = scored.select("row_id", "doc_id", *parts, F.posexplode_outer("rare").alias("at", "word"))
    first = F.coalesce("at", F.lit(0)) == 0
    rows = rows.select("row_id", "doc_id", *[F.when(first, F.col(p)).alias(p) for p in parts],
                       F.coalesce("word", F.concat(F.lit(" "), F.col("row_id").cast("string"))).alias("word"))
    extra = F.coalesce(F.log10(F.col("count") + 1), F.lit(0.0))
    return (rows.join(counts, "word", "left").groupBy("row_id", "doc_id")
            .agg(F.sum("n_tokens").alias("n_tokens"), (F.sum("n_known") + F.count("count")).alias("n_known"),
                 F.lit(total).cast("long").alias("train_tokens"), (F.sum("base_score") + F.sum(extra)).alias("base_score"),
                 (F.sum("score") + F.sum(extra)).alias("score")).drop("row_id"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document; one seventh of the documents is never learned from."""
    held_out = id_bucket(F.col("doc_id"), 7) == 2
    scored = score_documents(read(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
