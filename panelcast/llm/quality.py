"""Quality rules: robust multivariate outliers among text statistics.

A document becomes a short vector of transformed statistics.  For every
language and source, every language and the whole collection, the centre and
spread of the clean majority are estimated by the minimum covariance determinant: start from the shortest interval that
holds half of the values of each statistic, then repeat concentration steps,
each of which takes the half of the documents closest to the current centre
and recomputes mean and covariance from them.  So junk that makes up well over
a third of a group is still told from the rest.  A document is judged by its Mahalanobis
distance from all three; the more documents its own group has, the less the
wider ones count.  One that is far off is rejected.

A concentration step is one distributed aggregation.  Distances fall into
narrow logarithmic bins; each group's moments are summed per bin, and the
closest share of the group is a run of bins.  No group is ever gathered.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import saved

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COVERAGE = 0.5
# A covariance taken from the closest 50 % of normal vectors in 5 dimensions is too small by this factor.
CONSISTENCY = 1.91
STEPS = 4
QUANTILES = 20  # steps in which the shortest half is looked for
PRIOR = 20.0  # a group of so many documents counts as much as all wider ones together
CUTOFF = 30.0  # squared distance; beyond the 99.99 % point of 5 normal statistics
BINS_PER_OCTAVE = 8
STATISTICS = ("word_length", "symbol_share", "dup_share", "repeat_share", "upper_share")
# Smallest standard deviation taken for each statistic.  Most documents have
# no symbols or repeats at all; without a floor, a single one would be an outlier.
SPREAD_FLOOR = (0.10, 0.015, 0.10, 0.08, 0.05)
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"

COUNTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_upper long"
)


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of three words found at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of ``COUNTS_SCHEMA`` for one text; all 0 for NULL."""
    if not text:
        return (0,) * 7
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    spaces = sum(map(text.count, WHITE_SPACE))
    return (
        len(words),
        len(text) - spaces,
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(map(bytes.isupper, words)),
    )


def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by its counts."""
    names = [field.split()[0] for field in COUNTS_SCHEMA.split(", ")]
    for batch in batches:
        rows = np.array([text_counts(text.as_py()) for text in batch.columns[-1]], np.int64).reshape(-1, len(names))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(pa.array(column) for column in rows.T)],
            names=[*batch.schema.names[:-1], *names],
        )


def statistics() -> dict[str, Column]:
    """The transformed statistics, from the counts of a text with at least one word."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "word_length": F.log1p(F.col("word_chars") / words),
        "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "dup_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "upper_share": F.col("n_upper") / words,
    }


PAIRS = [(i, j) for i in range(len(STATISTICS)) for j in range(i, len(STATISTICS))]
MODEL_SCHEMA = "group long, n long, centre array<double>, precision array<double>"


def distance(model: Column) -> Column:
    """Squared Mahalanobis distance of a row from a group's model."""
    gaps = [F.col(name) - model["centre"][i] for i, name in enumerate(STATISTICS)]
    terms = [(1 if i == j else 2) * gaps[i] * gaps[j] * model["precision"][k] for k, (i, j) in enumerate(PAIRS)]
    return sum(terms[1:], terms[0])


def weighted_distance(levels: int) -> Column:
    """Distance from the models of a row's groups, each weighted by its size, the narrowest first.

    In a very small collection the weights stay under 1 in total: a few
    documents are little evidence against another.
    """
    total, left = F.lit(0.0), F.lit(1.0)
    for level in reversed(range(levels)):
        model = F.get("models", F.lit(level))
        share = model["n"] / (model["n"] + PRIOR)
        total, left = total + left * share * distance(model), left * (1 - share)
    return total


def shortest_half(quantiles: Column) -> Column:
    """``width, middle`` of the shortest interval between two of the ``QUANTILES`` that holds half of the values."""
    half = QUANTILES // 2
    intervals = [
        F.struct((quantiles[i + half] - quantiles[i]).alias("width"), quantiles[i + half // 2].alias("middle"))
        for i in range(half + 1)
    ]
    return F.array_min(F.array(*intervals))


def first_models(points: DataFrame) -> DataFrame:
    """Centres and spreads from the shortest halves, without correlations."""
    levels = [i / QUANTILES for i in range(QUANTILES + 1)]
    halves = (
        points.withColumn("group", F.explode("groups"))
        .groupBy("group")
        .agg(F.count("*").alias("n"), *[F.percentile_approx(name, levels, 1000).alias(name) for name in STATISTICS])
        .select("group", "n", *[shortest_half(F.col(name)).alias(name) for name in STATISTICS])
    )
    # half of a normal distribution lies within 1.349 standard deviations
    spreads = [
        F.greatest(F.col(name)["width"] / 1.349, F.lit(floor)) for name, floor in zip(STATISTICS, SPREAD_FLOOR, strict=True)
    ]
    return halves.select(
        "group",
        "n",
        F.array(*[F.col(name)["middle"] for name in STATISTICS]).alias("centre"),
        F.array(*[1 / (spreads[i] * spreads[i]) if i == j else F.lit(0.0) for i, j in PAIRS]).alias("precision"),
    )


def concentrate(bins: pd.DataFrame) -> pd.DataFrame:
    """New centre and inverse covariance of one group from its closest bins."""
    bins = bins.sort_values("bin")
    reached = bins["n"].cumsum().to_numpy()
    closest = bins.iloc[: int(np.searchsorted(reached, COVERAGE * reached[-1])) + 1].sum()
    size = len(STATISTICS)
    centre = np.array([closest[f"s{i}"] for i in range(size)]) / closest["n"]
    covariance = np.zeros((size, size))
    for i, j in PAIRS:
        covariance[i, j] = covariance[j, i] = closest[f"s{i}_{j}"] / closest["n"] - centre[i] * centre[j]
    precision = np.linalg.inv(CONSISTENCY * covariance + np.diag(np.square(SPREAD_FLOOR)))
    return pd.DataFrame(
        {
            "group": [int(bins["group"].iloc[0])],
            "n": [int(reached[-1])],
            "centre": [centre],
            "precision": [[precision[i, j] for i, j in PAIRS]],
        }
    )


def side_by_side(groups: DataFrame, models: DataFrame) -> DataFrame:
    """Per narrowest group the ``models`` of all groups around it, from the widest on."""
    level = groups.select(F.element_at("groups", -1).alias("own_group"), F.posexplode("groups").alias("level", "group"))
    model = F.struct("level", "group", "n", "centre", "precision")
    return level.join(models, "group").groupBy("own_group").agg(F.sort_array(F.collect_list(model)).alias("models"))


def concentration_step(points: DataFrame, models: DataFrame) -> DataFrame:
    """Moments per group and distance bin over all documents, then one small estimate per group.

    ``models`` are those of each narrowest group and the groups around it.
    """
    level = F.floor(F.log2(distance(F.col("model")) + 0.001) * BINS_PER_OCTAVE)
    sums = [F.sum(name).alias(f"s{i}") for i, name in enumerate(STATISTICS)]
    products = [F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"s{i}_{j}") for i, j in PAIRS]
    moments = (
        points.join(models, "own_group")
        .withColumn("model", F.explode("models"))
        .withColumn("group", F.col("model.group"))
        .withColumn("bin", F.greatest(F.lit(-80), F.least(F.lit(160), level)))
        .groupBy("group", "bin")
        .agg(F.count("*").alias("n"), *sums, *products)
    )
    return moments.groupBy("group").applyInPandas(concentrate, MODEL_SCHEMA)


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    by: tuple[str, ...] = ("lang", "source"),
) -> DataFrame:
    """Counts, rule outcome and verdict for every document.

    ``base_failed`` marks texts under 50 words or with more than half of
    their words in repeated three-word windows.  ``kept`` is false for those
    and for outliers.  Groups are nested: all documents, those alike in the
    first column of ``by``, in the first two, and so on; the smaller a group,
    the more the wider ones count.  NULL is a group value of its own.  NULL and empty
    texts have no words and fail.  Further columns are ignored; repeated rows
    are judged one by one.  An empty table gives an empty result.
    """
    values = [F.col(c).cast("string").alias(f"k{i}") for i, c in enumerate(by)]
    groups = F.array(*[F.xxhash64(F.lit(n), F.to_json(F.struct(F.lit(n), *values[:n]))) for n in range(len(by) + 1)])
    raw = docs.select(F.col(id_col).alias("doc_id"), groups.alias("groups"), F.col(text_col).cast("string").alias("text"))
    id_type = raw.schema["doc_id"].dataType.simpleString()
    counted = raw.mapInArrow(count_texts, f"doc_id {id_type}, groups array<long>, {COUNTS_SCHEMA}")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = saved(counted.withColumns(statistics()).withColumn("base_failed", failed), "quality-counts")
    rows = rows.withColumn("own_group", F.element_at("groups", -1))
    points = rows.where("NOT base_failed")
    nested = saved(points.select("groups").distinct(), "quality-groups")
    models = saved(side_by_side(nested, first_models(points)), "quality-models")
    for _ in range(STEPS):
        models = saved(side_by_side(nested, concentration_step(points, models)), "quality-models")
    far = weighted_distance(len(by) + 1)
    return rows.join(models, "own_group", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(far <= CUTOFF, F.lit(True))).alias("kept"),
        far.alias("distance"),
    )
