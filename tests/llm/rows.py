"""Small document tables for the tests. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, parts=3):
    """A documents table over ``texts``, with ids 1, 2, ..., spread over ``parts`` partitions."""
    rows = [(i, t, "en" if i % 3 else None, "web", None if t is None else len(t)) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def prose(seed, n_words, vocabulary=400):
    """Random words, among them some with capitals, digits and letters beyond ASCII."""
    rng = random.Random(seed)
    pick = lambda: (lambda k: f"w{k}" if k % 7 else f"É{k}Ab")(min(int(rng.expovariate(6 / vocabulary)), vocabulary))
    return " ".join(pick() for _ in range(n_words))


ODD = [None, "", " \t\n", "a", "A", "é", " ", "x" * 50_000, "0 " * 20_000, "🙂 🙂", "a\x00b", "\x85  end"]
