import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foodlens.llm import phrases
from tests.llm.rows import SCHEMA, documents, frame, sentence


def names(text):
    return phrases.phrases(pa.array([text]))[0].tolist()


def test_equal_passages_share_interior_names_at_any_offset():
    rng = random.Random(8)
    passage = sentence(rng, 200)
    for start in ("", "x", "ab", "some other words before "):
        inside, whole = names(start + passage + " and after"), names(passage)
        assert set(whole[4:-4]) <= set(inside)


def test_runs_and_short_texts():
    texts = ["", "a", "ab", "aaaa", "aaaaa", "abababababab", "a" * 100_000, "é"]
    prints = phrases.fingerprints(texts)
    assert len(prints[0]) == 0 and all(len(p) == 1 for p in prints[1:5])
    assert len({p.tobytes() for p in prints}) == len(texts)
    assert [p.tobytes() for p in phrases.fingerprints(texts[::-1])] == [p.tobytes() for p in prints][::-1]


@pytest.mark.parametrize("ranges", [1, 2, 30])
def test_next_documents(spark, ranges):
    rows = sorted(documents(9))
    got = {r["doc_id"]: r for r in phrases.compare_with_next(frame(spark, rows), ranges=ranges).collect()}
    assert len(got) == len(rows)
    for (doc_id, text, *_), (_, after, *_) in zip(rows, rows[1:] + rows[:1]):
        text, after, r = text or "", after or "", got[doc_id]
        assert (r["n_chars"], r["edited"]) == (len(text), text[:len(text) - len(text) // 4] + after[:len(text) // 4])
        a, b, c = phrases.fingerprints([text, r["edited"], after])
        assert (r["fingerprint"], r["edited_fingerprint"]) == (phrases.written(a), phrases.written(b))
        assert (r["near_edited"], r["near_next"]) == (phrases.likeness(a, b), phrases.likeness(a, c))
        if len(text) > 2000 and text.count("x ") < 1000 and len(set(text)) > 1:
            assert r["near_edited"] > 0.35 > r["near_next"]


def test_one_row_null_ids_and_empty_table(spark):
    one = phrases.compare_with_next(frame(spark, [(4, "abcdefgh", "", "", 1)])).collect()
    assert [(r["edited"], r["near_next"]) for r in one] == [("abcdefab", 1.0)]
    two = phrases.compare_with_next(frame(spark, [(None, "xxxx"), (4, "abcd"), (4, "abcd")], "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["edited"]) for r in two) == [("4", "abca"), ("4", "abcx"), ("None", "xxxa")]
    assert phrases.compare_with_next(frame(spark, [], SCHEMA)).collect() == []


def test_many_rows_of_one_id_fill_several_ranges(spark):
    rows = [(None if k % 3 else -7, f"text {k} of many") for k in range(300)] + [(2**62 + k, f"large {k}") for k in range(5)]
    got = phrases.compare_with_next(frame(spark, rows, "doc_id long, text string"), ranges=8)
    assert got.select(F.spark_partition_id()).distinct().count() == 8
    rows_back = got.collect()
    assert len(rows_back) == len(rows)
    assert [r["edited"] for r in rows_back if r["doc_id"] == 2**62 + 3] == ["large l"]
