"""Periodic runs against a search that tries every period at every place."""

import random
from fractions import Fraction

from panelcast.llm import runs


def brute_force(words):
    shortest = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(24, 3 * period):
                shortest.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in shortest.items())


def made_up(rng):
    """Random words with stretches that repeat, among them ones that are nearly periodic on a smaller scale."""
    words = [str(rng.randrange(rng.choice([1, 2, 5, 50]))).encode() for _ in range(rng.randint(0, 300))]
    for _ in range(rng.randint(0, 4) if words else 0):
        start, period = rng.randrange(len(words)), rng.randint(1, max(1, len(words) // 3))
        unit = rng.choice([words[start : start + period], [b"a"] * (period - 1) + [b"b"], [b"a", b"b"] * (period // 2) + [b"c"]])
        words[start : start + rng.choice([0, 3 * period])] = unit * rng.randint(1, 6)
    return words


def test_all_runs_are_found():
    rng = random.Random(4)
    one, two = [b"a"], [b"a", b"b"]
    for _ in range(10):  # Fibonacci words hold many overlapping repeats
        one, two = two, two + one
    texts = [made_up(rng) for _ in range(600)] + [two, [], [b"a"] * 1000]
    found = runs.runs_of(texts)
    assert found == [brute_force(words) for words in texts] and sum(map(len, found)) > 1000


def test_successor_queries():
    rng = random.Random(5)
    values = runs.np.array(rng.sample(range(300), 300))
    low = runs.np.array([rng.randrange(300) for _ in range(2000)])
    high = runs.np.array([rng.randint(a, 300) for a in low])
    bound = runs.np.array([rng.randrange(700) for _ in low])
    found = runs.WaveletTree(values).successor(low, high, bound, -1)
    for a, b, least, value in zip(low, high, bound, found, strict=True):
        assert value == min((v for v in values[a:b] if v >= least), default=-1)


def test_rows_of_documents(spark):
    # made-up texts
    line = "one two three four five six seven eight "
    rows = [(1, "start " + line * 4 + "end"), (2, None), (3, ""), (4, "no repeats here"), (5, "a " * 30 + "x " + "b " * 60), (1, "again")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, runs string")
    found = {(r.doc_id, len(r.runs)): r for r in runs.find_runs(docs).collect()}
    assert len(found) == 6 and found[1, 1].collapsed == "start " + line + "end" and found[1, 0].collapsed == "again"
    assert tuple(found[1, 1].strongest) == (1, 32, 8) and found[2, 0].strongest is None and found[2, 0].collapsed == ""
    assert tuple(found[5, 2].strongest) == (31, 60, 1) and found[5, 2].collapsed == "a x b"
    assert runs.find_runs(docs.limit(0)).count() == 0


def test_documents_are_put_together_in_any_number(spark, monkeypatch):
    rng = random.Random(6)
    texts = [b" ".join(made_up(rng)).decode() for _ in range(100)]
    batch = runs.pa.RecordBatch.from_arrays([runs.pa.array(range(100)), runs.pa.array(texts)], names=["doc_id", "text"])
    monkeypatch.setattr(runs, "WORDS_AT_ONCE", 700)
    rows = [row for part in runs._search(iter([batch])) for row in part.to_pylist()]
    for row, text in zip(rows, texts, strict=True):
        expected = brute_force(text.encode().split())
        assert [tuple(run.values()) for run in row["runs"]] == expected
        assert not expected or Fraction(row["strongest"]["length"], row["strongest"]["period"]) == max(Fraction(n, p) for _, n, p in expected)
