import os
from collections import Counter, defaultdict

import pytest

from foodlens.llm import alignment
from tests.llm.rows import SCHEMA, documents, frame

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = [" ", "  ", "a ", "a  b", " a", "x   y \n\n z", "▁ x", "a　 b", "a\xa0 b", "é é ", "<s> </s> <|endoftext|> a", "=" * 3000,
       "日本語 テキスト は", "\x00 a", "“x” y ", "it's  he'll", "\t\t a", "\r\n b", "😀 😀😀", "x" + " " * 500 + "y", "﻿a ﬁ"]


@pytest.fixture(scope="module")
def pair():
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        return alignment.TokenPair(a.read(), b.read())


def groups_of(text, pair):
    """The groups of one text, token by token, each text encoded as a whole."""
    a, b = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    sides = [pair.a_bytes[i] for i in a], [pair.b_bytes[i] for i in b]
    if not text or any(b"".join(s) != (" " + text).encode() for s in sides):
        return []
    found, group, at = [], ([], []), [0, 0]
    rest = [list(zip(a, sides[0])), list(zip(b, sides[1]))]
    while rest[0] or rest[1]:
        side = int(at[0] > at[1])
        token, piece = rest[side].pop(0)
        group[side].append(token)
        at[side] += len(piece)
        if at[0] == at[1]:
            found.append(group)
            group = ([], [])
    return found


def test_equal_to_plain_alignment(spark, pair):
    rows = [r for r in documents(2) if len(r[1] or "") < 60_000] + [(-k, t, None, None, None) for k, t in enumerate(ODD, 1)]
    plain = {r[0]: groups_of(r[1] or "", pair) for r in rows}
    links = {k: [(a, b) for x, y in groups for a in x for b in y] for k, groups in plain.items()}
    texts, best = Counter(p for found in links.values() for p in set(found)), defaultdict(int)
    for (a, _), n in texts.items():
        best[a] = max(best[a], n)
    aligned = alignment.align(frame(spark, rows).repartition(3), *FILES).checkpoint()
    assert {(r["a_id"], r["b_id"]): r["texts"] for r in alignment.pair_counts(aligned).collect()} == texts
    got = {r["doc_id"]: r for r in alignment.count_links(aligned).collect()}
    assert len(got) == len(rows)
    for k, groups in plain.items():
        r = got[k]
        assert r["groups"] == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups))
        assert r["n_links"] == len(links[k])
        assert r["n_best"] == sum(texts[p] == best[p[0]] for p in links[k])
        assert r["count_sum"] == sum(texts[p] for p in links[k])


def test_rows_without_texts_and_repeated_ids(spark):
    assert alignment.count_links(alignment.align(frame(spark, [], SCHEMA), *FILES)).collect() == []
    rows = [(None, None, None, None, None), (None, "", None, None, None), (1, "one two", None, None, None), (1, "one two", None, None, None)]
    got = alignment.count_links(alignment.align(frame(spark, rows), *FILES).checkpoint()).collect()
    assert sorted((r["doc_id"] or 0, r["n_a"], r["n_links"], r["count_sum"]) for r in got) == [(0, 0, 0, 0), (0, 0, 0, 0), (1, 2, 2, 4), (1, 2, 2, 4)]
