import hashlib
import re
from collections import defaultdict

from tests.llm.rows import ODD, SCHEMA, documents
from wardlake.llm.exact_dedup import drop_duplicates, duplicate_groups


def by_hand(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {
        doc_id: (min(g)[1], len(g), min(g)[1] == doc_id, hashlib.sha256(t.encode()).hexdigest())
        for t, g in groups.items()
        for _, doc_id in g
    }


def test_groups_equal_brute_force(spark):
    texts = [*ODD, *ODD, "a b", "ab ", " a\nb", "ab", *["same text"] * 60, *[f"t {i % 7}" for i in range(40)]]
    docs = documents(spark, texts, parts=11)
    found = {r[0]: tuple(r[1:]) for r in duplicate_groups(docs, fan_in=2).collect()}
    assert found == by_hand(enumerate(texts, 1))
    assert {r.doc_id for r in drop_duplicates(docs).collect()} == {k for k, v in found.items() if v[2]}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x", None, None, 1)] * 3 + [(2, "y", None, None, 1)], SCHEMA)
    assert sorted(r.kept for r in duplicate_groups(docs).collect()) == [False, False, True, True]
    assert sorted(r.doc_id for r in drop_duplicates(docs).collect()) == [1, 2]
    assert drop_duplicates(docs.withColumn("digest", docs.text).withColumn("kept_id", docs.text)).count() == 2
    assert duplicate_groups(docs.limit(0)).count() == 0
