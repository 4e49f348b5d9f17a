import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from foodlens.llm import search
from tests.llm.rows import SCHEMA, documents, frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_search(rows, asks, k):
    """Scores of all documents for each query."""
    docs = {r[0]: Counter(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))) for r in rows}
    seen = Counter(t for d in docs.values() for t in d)
    mean = sum(sum(d.values()) for d in docs.values()) / len(docs)
    idf = {t: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) for t, n in seen.items()}
    for q in docs:
        if asks(q):
            score = {d: sum(idf[t] * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for t in docs[q] if t in c) for d, c in docs.items()}
            yield q, sorted((round(-s, 6), d) for d, s in score.items() if s > 0)[:k]


@pytest.mark.parametrize("partitions, block, shard", [(1, 4_000_000, 10_000), (5, 200, 10_000), (5, 200, 5)])
def test_equals_brute_force(spark, partitions, block, shard):
    rows = documents(11)
    found = search.search(frame(spark, rows).repartition(partitions), F.col("doc_id") % 5 == 0, k=7, block_terms=block, shard_docs=shard).collect()
    want = {q: best for q, best in slow_search(rows, lambda d: d % 5 == 0, 7) if best}
    assert {r["query_id"] for r in found} == set(want)
    for q, best in want.items():
        own = sorted((r["rank"], round(-r["score"], 6), r["doc_id"]) for r in found if r["query_id"] == q)
        assert [r[0] for r in own] == list(range(1, len(best) + 1))
        assert [s for _, s, _ in own] == pytest.approx([s for s, _ in best], abs=2e-6)


def test_repeated_null_and_empty(spark):
    rows = [(5, "a b"), (5, "a b"), (None, "a b"), (10, None), (15, ""), (7, "b")]
    got = search.search(frame(spark, rows, "doc_id long, text string"), F.lit(True)).collect()
    assert sorted((r["query_id"], r["rank"], r["doc_id"]) for r in got) == [(5, 1, 5), (5, 2, 5), (5, 3, 7), (7, 1, 7), (7, 2, 5), (7, 3, 5)]
    assert search.search(frame(spark, [], SCHEMA), F.lit(True)).collect() == []


def test_long_texts_ask_with_all_their_terms(spark):
    # Every rare word is in one other document; the common ones together weigh more than any of them.
    rare, common = [f"rare{i}" for i in range(40)], [f"common{i}" for i in range(40)]
    rows = [(0, " ".join(rare + common)), (1, " ".join(common)), (2, " ".join(common))]
    rows += [(10 + i, f"{word} " + " ".join(f"other{i}_{j}" for j in range(39))) for i, word in enumerate(rare)]
    got = search.search(frame(spark, rows, "doc_id long, text string"), F.col("doc_id") == 0, k=3).collect()
    assert [r["doc_id"] for r in sorted(got, key=lambda r: r["rank"])] == [0, 1, 2]
