import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from wardlake.llm.prefix_trie import prefix_trie
from wardlake.llm.queries import shared_prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def by_hand(rows):
    """Rebuilds every conversation and walks all its prefixes."""
    original = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        original[conv].append((role or "", text or ""))
    rebuilt = {}
    for c in original:
        head = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = (*original.get(c - c % 100, [])[:head], *original[c][head:])
    members = defaultdict(list)
    for c, turns in sorted(rebuilt.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(rebuilt[c]) == len(node))
        yield (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node],
               saved[node], hashlib.sha256(ends.encode()).hexdigest())


def trie(spark, rows, parts, tmp_path):
    """Through the stored table, as the job reads it."""
    spark.createDataFrame(rows, SCHEMA).repartition(parts).write.parquet(f"{tmp_path}/conversations.parquet")
    return sorted(map(tuple, shared_prefixes(spark, str(tmp_path)).collect()), key=str)


# All turns are made up for the tests.
def test_nodes_equal_brute_force(spark, tmp_path):
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "tool"]), rng.choice(["a", "b", "é🙂", "long " * 50])) for c in [*range(60), *range(100, 130), *range(205, 230)] for t in range(rng.randrange(1, 8))]
    rows += [(300, t, "user", f"t{t % 5}") for t in range(700)] + [(c, t, "user", f"t{t % 5}") for c in (301, 302) for t in range(650 + c)]
    rows += [(c, t, "user", f"same {t}") for c in range(400, 480) for t in range(4)]
    assert trie(spark, rows, 7, tmp_path) == sorted(by_hand(rows), key=str)


def test_odd_rows(spark, tmp_path):
    rows = [(0, None, None, None), (0, None, "user", None), (0, 1, "user", "x"), (0, 1, "user", "x"), (0, 1, None, "userx"), (0, 2, "u", "serx"),
            (1, 5, "", ""), (2, -1, "user", "x"), (150, 1, "a", "b"), (150, 1, "a", "b"), (151, None, None, "y" * 100_000), (153, 0, "q", "")]
    assert trie(spark, rows, 2, tmp_path) == sorted(by_hand(rows), key=str)


def test_no_conversations_and_clashing_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty, F.col("conv_id"), F.lit(0), 0).count() == 0
    clashing = spark.createDataFrame([(1, 1, "user", "x", 5, 6), (None, 1, "user", "x", 5, 6)], SCHEMA + ", at int, position int")
    assert [r.depth for r in prefix_trie(clashing, F.col("conv_id"), F.lit(0), 0).orderBy("depth").collect()] == [0, 1]
