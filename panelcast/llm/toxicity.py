"""Toxicity scores from a weighted finite-state grammar of hostile clauses.

Words are read as symbols: insult, threat, target, negation, report, or the end
of a clause.  One small transducer per kind of evidence changes the weight of
hostile words that follow: a target raises it, a negation or reported speech
lowers it, until the clause ends.  Their composition is one machine that reads
each clause once, and a text is scored by its clauses, not by isolated words.

Which words are hostile is learned from labelled texts, as whole words and as
word beginnings, since many languages inflect.  A logistic curve over the
clause scores turns them into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 20_000  # labelled texts the grammar is learned from
MAX_WORDS = 5_000  # learned words and word beginnings
MIN_EVIDENCE = 20.0  # likelihood ratio that a word goes with toxic texts
BEGINNINGS = (4, 5, 6)
REMEMBERED = 500_000
EDGES = ".,;:!?\"'()[]{}<>|*#$%&-_"

OTHER, END, TARGET, NEGATION, REPORT, THREAT, INSULT = range(7)
WORDS = {
    TARGET: "you your he she they them him her du dich ihr euch er sie tu toi vous il elle ils elles tú usted ustedes él ella ellos",
    NEGATION: "not no never nobody isn't aren't don't nicht kein keine nie niemand pas jamais aucun nunca jamás nadie",
    REPORT: "said says wrote called quoted claimed sagte schrieb nannte zitierte dit écrit cité dijo escribió llamó citó",
    THREAT: "kill hurt destroy shoot töten umbringen verletzen tuer frapper détruire matar golpear destruir",
}
THREAT_WEIGHT = 1.0


def one_way(symbol: int, factor: float) -> dict[tuple[int, int], tuple[int, float]]:
    """A transducer that, once it has read ``symbol``, multiplies hostile weights by ``factor`` until the clause ends."""
    arcs = {}
    for state, read in product((0, 1), range(7)):
        after = 0 if read == END else 1 if read == symbol else state
        arcs[state, read] = (after, factor if state and read in (THREAT, INSULT) else 1.0)
    return arcs


def compose(*parts: dict[tuple[int, int], tuple[int, float]]) -> dict[tuple[int, int], tuple[int, float]]:
    """One transducer that runs all parts side by side and multiplies their factors."""
    arcs = {}
    for states in product((0, 1), repeat=len(parts)):
        for read in range(7):
            steps = [part[state, read] for part, state in zip(parts, states, strict=True)]
            after = sum(step[0] << i for i, step in enumerate(steps))
            arcs[sum(s << i for i, s in enumerate(states)), read] = (after, math.prod(step[1] for step in steps))
    return arcs


GRAMMAR = compose(one_way(TARGET, 1.5), one_way(NEGATION, 0.5), one_way(REPORT, 0.5), one_way(THREAT, 1.5))


def forms(word: str) -> list[str]:
    """A word's features: itself, and its beginnings marked by a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


class Reader(dict):
    """Symbol and weight by written word; plain words map to ``None``."""

    def __init__(self, hostile: dict[str, float]):
        super().__init__()
        self.hostile = hostile
        self.known = {word: symbol for symbol, words in WORDS.items() for word in words.split()}

    def __missing__(self, written: str) -> tuple[int, float] | None:
        word = written.strip(EDGES)
        weight = max((self.hostile.get(form, 0.0) for form in forms(word)), default=0.0)
        if weight:
            read = (INSULT, weight)
        elif word in self.known:
            read = (self.known[word], THREAT_WEIGHT if self.known[word] == THREAT else 0.0)
        else:
            read = None
        if written[-1] in ".!?;:":
            read = (read or (OTHER, 0.0)) + (END,)
        if len(self) < REMEMBERED:
            self[written] = read
        return read

    def clauses(self, text: str | None) -> tuple[float, float]:
        """The sum of all clause scores, on a log scale, and the highest one."""
        if not text:
            return 0.0, 0.0
        reads = [read for read in map(self.__getitem__, text.lower().split()) if read]
        if not any(read[1] for read in reads):
            return 0.0, 0.0
        state, clause, total, highest = 0, 0.0, 0.0, 0.0
        for symbol, weight, *end in reads:
            state, factor = GRAMMAR[state, symbol]
            clause += weight * factor
            if end:
                state = GRAMMAR[state, END][0]
                total, highest, clause = total + clause, max(highest, clause), 0.0
        return math.log1p(total + clause), max(highest, clause)


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``text, toxic`` of up to ``limit`` labelled documents, taken in hash order."""
    chosen = (
        labels.where(F.col("toxic").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def learn_words(texts: DataFrame) -> dict[str, float]:
    """Weights of the words and beginnings that go with toxic texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = {word.strip(EDGES) for word in set((text.as_py() or "").lower().split())}
                found[toxic].update({form for word in words if word for form in forms(word)})
                found[toxic][""] += 1
        for toxic, counts in found.items():
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counts.keys()), pa.array([toxic] * len(counts), pa.int32()), pa.array(counts.values(), pa.int64())],
                    names=["form", "toxic", "n"],
                )

    sums = texts.mapInArrow(count, "form string, toxic int, n long").groupBy("form").agg(
        *[F.sum(F.when(F.col("toxic") == side, F.col("n")).otherwise(0)).alias(name) for side, name in ((1, "t"), (0, "c"))]
    )
    sums = sums.persist()
    size = sums.where("form = ''").first()
    if size is None or not size["t"] or not size["c"]:
        return {}
    toxic, clean = float(size["t"]), float(size["c"])
    share = (F.col("t") + F.col("c")) / (toxic + clean)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    evidence = 2 * (
        part(F.col("t"), share * toxic) + part(F.col("c"), share * clean)
        + part(toxic - F.col("t"), (1 - share) * toxic) + part(clean - F.col("c"), (1 - share) * clean)
    )
    odds = F.log(((F.col("t") + 0.5) / (toxic + 1)) / ((F.col("c") + 0.5) / (clean + 1)))
    found = (
        sums.where("form != ''").select("form", evidence.alias("evidence"), odds.alias("odds"))
        .where((F.col("evidence") >= MIN_EVIDENCE) & (F.col("odds") > 2))
        .orderBy(F.desc("evidence"), "form").limit(MAX_WORDS).collect()
    )
    sums.unpersist()
    return {row["form"]: row["odds"] for row in found}


def fit_curve(features: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression with a small penalty, by Newton's method."""
    inputs = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(inputs.shape[1])
    penalty = np.diag([1e-3, 0.1, 0.1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (toxic - chance) - penalty @ weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def _measure(texts: DataFrame, hostile: dict[str, float], passed: str) -> DataFrame:
    """Replace the text, the first column, by its clause scores; ``passed`` names the other column and its type."""
    shared = texts.sparkSession.sparkContext.broadcast(hostile)  # MAX_WORDS entries at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in batches:
            scores = np.array([reader.clauses(text.as_py()) for text in batch.column(0)], float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(scores[:, 0]), pa.array(scores[:, 1])], [batch.schema.names[1], "total", "highest"]
            )

    return texts.mapInArrow(run, f"{passed}, total double, highest double")


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, score`` of every document; the higher, the likelier it is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or NULL) of the documents to
    learn from, of which ``max_labelled`` are used.  NULL and empty texts
    score like texts without any hostile clause.  Without examples of both
    kinds only threats count.  Repeated rows score alike; other columns are
    ignored.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    learned = labelled_texts(texts, labels, max_labelled)
    hostile = learn_words(learned)
    rows = _measure(learned, hostile, "toxic int").limit(max_labelled).toPandas()
    if rows["toxic"].nunique() > 1:
        weights = fit_curve(rows[["total", "highest"]].to_numpy(), rows["toxic"].to_numpy(float))
    else:
        weights = np.array([-3.0, 1.0, 1.0])
    start, total, highest = map(float, weights)
    scored = _measure(texts.select("text", "doc_id"), hostile, "doc_id long")
    return scored.select(
        "doc_id", (1 / (1 + F.exp(-(start + total * F.col("total") + highest * F.col("highest"))))).alias("score")
    )
