import random
import re

import numpy as np
import xxhash

from foodlens.llm import near_copies
from foodlens.llm.components import connected_components
from tests.llm.rows import SCHEMA, documents, frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(ids, prints, bits=2):
    """The smallest id reachable over links, by trying every pair."""
    root = list(range(len(ids)))
    changed = True
    near = [(a, b) for a in range(len(ids)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= bits]
    while changed:
        changed = False
        for a, b in near:
            low = min(root[a], root[b], key=lambda k: ids[k])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return [ids[k] for k in root]


def test_equals_brute_force(spark):
    rows = documents(2)
    prints = [slow_fingerprint(r[1]) for r in rows]
    got = near_copies.near_copy_groups(frame(spark, rows)).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == {r[0]: p for r, p in zip(rows, prints)}
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(zip([r[0] for r in rows], slow_groups([r[0] for r in rows], prints)))


def test_links_across_shards(spark):
    """Clusters and chains of fingerprints, spread over many small shards."""
    rng = np.random.default_rng(5)
    prints = set()
    for center in rng.integers(0, 1 << 63, 40).tolist():
        prints.add(center)
        for _ in range(25):
            center ^= int((1 << rng.integers(63)) | (1 << rng.integers(63)))
            prints.add(center)
    prints = sorted(prints)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {r["node"]: r["root"] for r in near_copies.link_fingerprints(df, shard_size=60, sample=300).collect()}
    assert [got.get(p, p) for p in prints] == slow_groups(prints, prints)
    assert len({got.get(p, p) for p in prints}) < 60


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{k}" for k in range(50))
    rows = [(5, text), (5, text), (2, text), (9, text), (None, text), (7, "other words are here"), (8, None), (11, "")]
    docs = frame(spark, [(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    got = near_copies.drop_near_copies(docs).collect()
    assert sorted((r["doc_id"], r["fingerprint"]) for r in got) == [(2, "x"), (7, "x"), (8, "x")]


def test_rows_that_share_an_id_are_told_apart(spark):
    """One row of each group stays, whether ids repeat or are missing."""
    text, other = (" ".join(f"{w}{k}" for k in range(300)) for w in ("word", "other"))
    rows = [(1, text), (2, text + " end"), (2, other), (None, other + " end"), (None, "short text"), (None, "short text"), (None, "more short text")]
    got = near_copies.drop_near_copies(frame(spark, rows, "doc_id long, text string"), max_bits=6).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == [(0, "more short text"), (0, "short text"), (1, text), (2, other)]


def test_empty_table(spark):
    assert near_copies.near_copy_groups(frame(spark, [], SCHEMA)).collect() == []


def test_components_of_large_stars_and_chains(spark):
    rng = random.Random(4)
    links = [(0, k) for k in range(1, 400)] + [(k, k + 1) for k in range(1000, 1060)] + [(5000, k) for k in range(4000, 4300)]
    links += [(rng.randrange(6000, 6200), rng.randrange(6000, 6200)) for _ in range(120)] + [(7, 7), (8, 0)]
    root = {k: k for link in links for k in link}
    while True:
        low = [min(root[a], root[b]) for a, b in links]
        if all(root[a] == root[b] for a, b in links):
            break
        for (a, b), r in zip(links, low):
            root[a], root[b] = min(root[a], r), min(root[b], r)
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r["node"], r["root"]) for r in got) == sorted((k, r) for k, r in root.items() if k != r)
