"""Ranked search against scores worked out term by term."""

import math
import random
import re
from collections import Counter

import pytest

from panelcast.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def expected_ranks(docs, items, k):
    counted = [(doc, terms(text)) for doc, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    ranks = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            norm = 75 + 25 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm))
                for t, times in terms(text).items() if t in c
            )
            if score > 0:
                scores.append((-score, doc))
        ranks += [(item, place + 1, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(ranks, key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with ties, copies, words inside words, other scripts, and NULL, empty and very long ones."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abÉß漢0", k=rng.randint(1, 3))) for _ in range(60)]
    make = lambda size: "".join(rng.choice(words) + rng.choice([" ", ", ", "-", "\n", " "]) for _ in range(size))
    docs = [(i, make(rng.randint(1, 60))) for i in range(300)]
    docs += [(300 + i, docs[i][1].upper()) for i in range(40)] + [(400, None), (401, ""), (402, "..."), (403, make(20_000))]
    items = [(i, make(rng.randint(1, 30))) for i in range(25)] + [(25, None), (26, "!"), (27, "unheard-of"), (3, "a b")]
    return docs, items


@pytest.mark.parametrize("most_items", [2_000, 7])
def test_ranks_equal_brute_force(spark, rows, monkeypatch, most_items):
    docs, items = rows
    monkeypatch.setattr(lexical, "MOST_ITEMS", most_items)
    monkeypatch.setattr(lexical, "DOCUMENTS_AT_ONCE", 50)
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int").repartition(4)
    found = lexical.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert sorted(map(tuple, found.collect()), key=str) == expected_ranks(docs, items, 5)


def test_empty_tables(spark, rows):
    docs, items = (spark.createDataFrame(r, f"{name} long, text string") for r, name in zip(rows, ("doc_id", "item_id"), strict=True))
    assert lexical.rank_documents(docs, items.limit(0)).count() == lexical.rank_documents(docs.limit(0), items).count() == 0
