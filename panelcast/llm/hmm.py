"""Language-model scores from a hidden Markov model over word classes.

A word's class is its ending; a hidden state prefers some classes and some next
states, and so comes to stand for a language or a style of text.  Given its
class, a word is as likely as its count among the words of that class.  The
probability of a text is then exact: the forward recursion sums over all state
sequences, and the words' counts give the rest.

Counts cover all training texts.  Baum-Welch training sums expected counts per
state and class over the partitions; only these, a table of fixed size, reach
the driver.  The commonest words are broadcast with their counts, up to a fixed
number; all others meet their counts in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import saved

STATES = 8
CLASSES = 2048
END = CLASSES  # the class of the token that ends a text
END_WORD = b" "  # no word holds a space
ROUNDS = 4
COMMON_WORDS = 100_000
SEGMENT = 64  # tokens that training looks at together
SEGMENTS = 4096
SMOOTHING = 0.1
HELD_COUNTS = 500_000


class Classes(dict):
    """Class by word ending."""

    def __missing__(self, ending: bytes) -> int:
        self[ending] = found = xxhash.xxh3_64_intdigest(ending) % CLASSES
        return found

    def of(self, words: list[bytes]) -> list[int]:
        return [self[word[-3:]] for word in words]


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case."""
    return text.encode().lower().split() if text else []


@dataclass
class Model:
    """Start and middle distribution over states, transitions, and class probabilities by class and state."""

    start: np.ndarray
    middle: np.ndarray
    moves: np.ndarray
    classes: np.ndarray

    @staticmethod
    def first(class_counts: np.ndarray, seed: int = 7) -> Model:
        """States that each favour random classes and tend to stay."""
        noise = np.random.default_rng(seed).lognormal(0, 1, (CLASSES + 1, STATES))
        even = np.full(STATES, 1 / STATES)
        moves = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
        return Model(even, even, moves, Model.spread((class_counts[:, None] + 1) * noise))

    def narrow(self) -> Model:
        """The same model in single precision, enough for sums of scaled probabilities."""
        return Model(*(part.astype(np.float32) for part in (self.start, self.middle, self.moves, self.classes)))

    @staticmethod
    def spread(counts: np.ndarray) -> np.ndarray:
        """Class probabilities per state, with a small part spread over all classes."""
        return 0.9999 * counts / counts.sum(axis=0) + 0.0001 / len(counts)

    @staticmethod
    def from_counts(counts: dict[str, np.ndarray]) -> Model:
        def share(values: np.ndarray) -> np.ndarray:
            return (values + 0.01) / (values + 0.01).sum(axis=-1, keepdims=True)

        return Model(share(counts["start"]), share(counts["classes"].sum(axis=0)), share(counts["moves"]), Model.spread(counts["classes"] + 1e-6))


def expected_counts(model: Model, seen: np.ndarray) -> dict[str, np.ndarray]:
    """Baum-Welch counts of segments, one per row of classes; a text starts anew after each end token."""
    steps = np.ascontiguousarray(seen.T)
    length, rows = steps.shape
    chances = model.classes[steps]
    ahead, scale = np.empty_like(chances), np.empty((length, rows, 1), chances.dtype)
    fresh = [np.flatnonzero(before == END) for before in steps[:-1]]  # rows where a text starts at step t + 1
    state = np.broadcast_to(model.middle, (rows, STATES))
    for t in range(length):
        if t:
            state = state @ model.moves
            state[fresh[t - 1]] = model.start
        np.multiply(state, chances[t], out=ahead[t])
        np.sum(ahead[t], axis=1, keepdims=True, out=scale[t])
        ahead[t] /= scale[t]
        state = ahead[t]
    chances /= scale
    moves, started = np.zeros((STATES, STATES)), np.zeros(STATES)
    behind = np.ones((rows, STATES), chances.dtype)
    for t in range(length - 1, 0, -1):
        new = fresh[t - 1]
        arrived = chances[t] * behind
        ahead[t] *= behind
        started += ahead[t][new].sum(axis=0)
        moves += ahead[t - 1].T @ arrived - ahead[t - 1][new].T @ arrived[new]
        behind = arrived @ model.moves.T
        behind[new] = 1
    ahead[0] *= behind
    flat, occupied = steps.ravel(), ahead.reshape(-1, STATES).T
    by_class = np.stack([np.bincount(flat, weights, CLASSES + 1) for weights in occupied], axis=1)
    return {"start": started, "moves": moves * model.moves, "classes": by_class}


def log_likelihoods(model: Model, texts: list[list[int]]) -> np.ndarray:
    """Natural log-probability of each class sequence, by the scaled forward recursion over whole texts."""
    lengths = np.array([len(text) for text in texts])
    order = np.argsort(-lengths, kind="stable")
    flat = np.concatenate([np.array(texts[i]) for i in order]) if len(texts) else np.empty(0, int)
    lengths = lengths[order]
    offsets = np.cumsum(lengths) - lengths
    state, total = np.broadcast_to(model.start, (len(texts), STATES)), np.zeros(len(texts))
    running = len(texts)
    for t in range(int(lengths[0]) if len(texts) else 0):
        while lengths[running - 1] <= t:
            running -= 1
        state = state[:running] @ model.moves if t else state
        state = state * model.classes[flat[offsets[:running] + t]]
        scale = state.sum(axis=1)
        state = state / scale[:, None]
        total[:running] += np.log(scale)
    result = np.empty(len(texts))
    result[order] = total
    return result


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts ``word, class, n`` of all tokens, ends included."""
    classes, counts = Classes(), Counter()

    def flush() -> pa.RecordBatch:
        words = list(counts)
        kinds = [END if word == END_WORD else classes[word[-3:]] for word in words]
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array(kinds, pa.int32()), pa.array(counts.values(), pa.int64())],
            names=["word", "class", "n"],
        )

    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
            counts[END_WORD] += 1
            if len(counts) > HELD_COUNTS:
                yield flush()
                counts.clear()
    if counts:
        yield flush()


def train(texts: DataFrame, class_counts: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all texts; each round is one distributed sum of expected counts."""
    model = Model.first(class_counts)
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], model: Model = model.narrow()) -> Iterator[pa.RecordBatch]:
            classes, held, sums = Classes(), [], None

            def add(seen: np.ndarray) -> None:
                nonlocal sums
                counts = expected_counts(model, seen)
                sums = counts if sums is None else {name: sums[name] + counts[name] for name in sums}

            for batch in batches:
                for text in batch.column(0):
                    held += classes.of(tokens(text.as_py()))
                    held.append(END)
                    while len(held) >= SEGMENT * SEGMENTS:
                        add(np.array(held[: SEGMENT * SEGMENTS]).reshape(SEGMENTS, SEGMENT))
                        held = held[SEGMENT * SEGMENTS :]
            whole = len(held) // SEGMENT * SEGMENT
            if whole:
                add(np.array(held[:whole]).reshape(-1, SEGMENT))
            if held[whole:]:
                add(np.array([held[whole:]]))
            if sums is not None:
                for kind, values in sums.items():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([kind] * values.size), pa.array(np.arange(values.size, dtype=np.int32)), pa.array(values.ravel())],
                        names=["kind", "cell", "value"],
                    )

        shapes = {"start": (STATES,), "moves": (STATES, STATES), "classes": (CLASSES + 1, STATES)}
        counts = {kind: np.zeros(math.prod(shape)) for kind, shape in shapes.items()}
        cells = texts.mapInArrow(expect, "kind string, cell int, value double").groupBy("kind", "cell")
        for row in cells.agg(F.sum("value").alias("value")).collect():
            counts[row["kind"]][row["cell"]] = row["value"]
        model = Model.from_counts({kind: counts[kind].reshape(shape) for kind, shape in shapes.items()})
    return model


def common_from(counts: DataFrame, most: int = COMMON_WORDS) -> int:
    """The smallest count that no more than ``most`` words reach, from a few hundred levels of counts."""
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.min("n").alias("least"), F.max("n").alias("largest"))
    reached, least = 0, 1
    for row in sorted(levels.collect(), key=lambda row: -row["level"]):
        reached += row["words"]
        if reached > most:
            return row["largest"] + 1
        least = row["least"]
    return least


PARTIAL_SCHEMA = "row long, doc_id long, n_tokens long, n_known long, common double, structure double, rare array<struct<word:binary,n:long>>"
RARE = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))


def score_texts(docs: DataFrame, training: Column, rounds: int = ROUNDS) -> DataFrame:
    """Scores of every document under a model of those that ``training`` marks.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``:
    tokens are the words and one end; known ones occur in training;
    ``base_score`` is the log10-probability by smoothed word counts alone,
    ``score`` that of the model.  NULL and empty texts are a single end token.
    Repeated rows are scored one by one, other columns are ignored, an empty
    table gives an empty result.  Without training texts all words are unknown.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), training.alias("_training")
    )
    learned = texts.where("_training").select("text")
    counts = saved(
        learned.mapInArrow(count_words, "word binary, class int, n long")
        .groupBy("word", "class").agg(F.sum("n").alias("n")),
        "word-counts",
    )
    sizes = np.zeros((CLASSES + 1, 2))
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[row["class"]] = row["n"], row["words"]
    n_tokens, n_words = sizes.sum(axis=0)
    denominator = math.log10(n_tokens + SMOOTHING * (n_words + 1))
    # log10 of the weight of all words of a class, one unknown word among them
    class_weight = np.log10(sizes[:, 0] + SMOOTHING * (sizes[:, 1] + 1))
    model = train(learned, sizes[:, 0], rounds)
    commonest = counts.where(F.col("n") >= common_from(counts)).collect()
    shared = docs.sparkSession.sparkContext.broadcast(
        {bytes(row["word"]): math.log10(row["n"] + SMOOTHING) for row in commonest}
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, classes, number = shared.value, Classes(), TaskContext.get().partitionId() << 40
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sequences, rows = [], []
                for text in batch.column(1):
                    words = tokens(text.as_py())
                    sequences.append([*classes.of(words), END])
                    words.append(END_WORD)
                    weights = list(map(common.get, words))
                    known = [weight for weight in weights if weight is not None]
                    rare = (
                        Counter(word for word, weight in zip(words, weights, strict=True) if weight is None)
                        if len(known) < len(words) else {}
                    )
                    rows.append((len(words), len(known), math.fsum(known), [{"word": w, "n": n} for w, n in rare.items()]))
                structure = log_likelihoods(model, sequences) / math.log(10)
                structure -= [class_weight[sequence].sum() for sequence in sequences]
                lengths, known, sums, rare = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(number, number + len(rows))), batch.column(0), pa.array(lengths, pa.int64()),
                        pa.array(known, pa.int64()), pa.array(sums, pa.float64()), pa.array(structure), pa.array(rare, RARE),
                    ],
                    names=["row", "doc_id", "n_tokens", "n_known", "common", "structure", "rare"],
                )
                number += len(rows)

    partial = saved(texts.select("doc_id", "text").mapInArrow(score, PARTIAL_SCHEMA), "text-scores")
    rare = partial.select("row", F.explode("rare").alias("rare")).select("row", "rare.word", F.col("rare.n").alias("times"))
    looked_up = rare.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_sum"),
    )
    weight = F.col("common") + F.coalesce("rare_sum", F.lit(0.0))
    return partial.drop("rare").join(looked_up, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(n_tokens)).cast("long").alias("train_tokens"),
        (weight - F.col("n_tokens") * denominator).alias("base_score"),
        (weight + F.col("structure")).alias("score"),
    )
