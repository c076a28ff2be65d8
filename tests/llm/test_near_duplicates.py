import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, prose
from wardlake.llm.near_duplicates import _unseen_pairs, drop_near_duplicates, near_duplicates


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_hand(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    top = list(range(len(texts)))
    find = lambda i: i if top[i] == i else find(top[i])
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                low, high = sorted((find(i), find(j)))
                top[high] = low
    return [(i + 1, len(s), find(i) + 1) for i, s in enumerate(sets)]


def edited(text, share, rng):
    return " ".join(f"new{rng.random()}" if rng.random() < share else w for w in text.split())


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_equal_brute_force(spark, size, percent):
    rng = random.Random(size)
    texts = [*ODD, "a b", "A  b", "a b c", "b a"]
    for seed in range(8):  # groups of copies with few or many changed words, and chains of copies of copies
        text = prose(seed, rng.choice([12, 60, 300]))
        texts += [edited(text, rng.choice([0, 0.005, 0.01, 0.03, 0.1]), rng) for _ in range(25)]
        for _ in range(8):
            text = edited(text, 0.015, rng)
            texts.append(text + " " + prose(seed + 100, rng.randint(0, 3)))
    rng.shuffle(texts)
    assert sorted(map(tuple, near_duplicates(documents(spark, texts, 5), size, percent).collect())) == by_hand(texts, size, percent)


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_one_of_each_group_stays_as_it_was(spark):
    text = prose(1, 200)
    docs = documents(spark, [text, "b", text + " end", None, "b", None]).withColumn("kept_id", F.lit("x"))
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema and {(r.doc_id, r.kept_id) for r in kept.collect()} == {(i, "x") for i in (1, 2, 4, 6)}


def test_only_documents_that_may_link_meet(spark):
    rows = [(d, 100 - d % 3 * 4, d, d % 11, t, d // 2) for d in range(60) for t in (1, 2 + d % 2)]
    known = spark.createDataFrame(rows, "doc_id long, n long, whole long, place int, token long, component long")
    may = lambda x, y: 10 * min(x[1], y[1]) >= 9 * max(x[1], y[1]) and 190 * min(x[1] - x[3], y[1] - y[3]) >= 90 * (x[1] + y[1])
    pairs = _unseen_pairs(known, 90)
    assert sorted(map(tuple, pairs.collect())) == sorted({(x[0], y[0]) for x in rows for y in rows if x[4] == y[4] and x[5] < y[5] and may(x, y)})
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    documents_meet = [line for line in plan.splitlines() if "Join" in line and "component_x" in line]
    assert documents_meet and all(re.search(r"n_y#\d+L? = n_y#", line) and re.search(r"place_y#\d+ = place_y#", line) for line in documents_meet)
