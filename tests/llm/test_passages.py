import re

import pytest

from foodlens.llm.passages import COVER, PERIOD, remove_repeated_passages
from tests.llm.rows import SCHEMA, documents, frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window=13):
    """Per row: number of words, number removed, kept words; every window compared with every other."""
    words = [WORD.findall(r[1] or "") for r in rows]
    ids = [r[0] if r[0] is not None else float("inf") for r in rows]
    first = {}
    for i, w in zip(ids, words):
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in zip(ids, words):
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("block_bytes", [2_000, 1 << 22])
def test_equals_brute_force(spark, block_bytes):
    rows = documents()
    got = remove_repeated_passages(frame(spark, rows), block_bytes=block_bytes).collect()
    want = {r[0]: w for r, w in zip(rows, brute_force(rows))}
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want
    assert sum(w[1] for w in want.values()) > 500


def test_repeated_and_null_ids(spark):
    text = " ".join(f"w{k}" for k in range(20))
    rows = [(None, text), (None, text), (4, text), (4, text), (9, "x " + text)]
    docs = frame(spark, [(*r, 7, "k") for r in rows], "doc_id long, text string, n_words int, block string")
    got = sorted((str(r["doc_id"]), r["n_removed"], r["block"]) for r in remove_repeated_passages(docs).collect())
    assert got == [("4", 0, "k"), ("4", 0, "k"), ("9", 20, "k"), ("None", 20, "k"), ("None", 20, "k")]


def test_layout_of_whole_texts_stays(spark):
    rows = [(1, "a  b\nc"), (2, None), (3, "")]
    got = remove_repeated_passages(frame(spark, rows, "doc_id long, text string"), keep_layout=True)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == dict(rows)


def test_empty_table(spark):
    assert remove_repeated_passages(frame(spark, [], SCHEMA)).collect() == []
