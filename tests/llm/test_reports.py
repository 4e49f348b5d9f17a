"""The reports' own columns (digests, spans, written fingerprints) against short code. All credentials are made up for the test."""

import hashlib
import re

import pytest

from foodlens.llm import reports
from tests.llm.rows import documents, frame
from tests.llm.test_near_copies import slow_fingerprint, slow_groups
from tests.llm.test_passages import brute_force

BASE = {
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
LEAST = {"assign": 8, "access": 16, "hex": 32}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture()
def folder(spark, scratch_dir):
    def write(rows):
        frame(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
        return scratch_dir
    return write


def test_found_secrets(spark, folder):
    rows = documents(6) + [(1, "é token = 'abcdefgh1' then AKIA" + "Q" * 12 + " and " + "0f" * 16, "en", "made", 0),
                           (2, "Password: " + "ab" * 20 + "\nsecret=short API_KEY=\"x.y-z_12345\"", "en", "made", 0)]
    got = {r["doc_id"]: r for r in reports.found_secrets(spark, folder(rows)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        spans = [(m.start(), order, kind, m.end()) for order, (kind, pattern) in enumerate(BASE.items())
                 for m in pattern.finditer(text or "") if len(m[m.re.groups]) >= LEAST[kind]]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        r = got[doc_id]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[2] == kind for s in spans) for kind in BASE]
        assert r["base_sha256"] == sha256(",".join(listed))
        assert set(listed) <= set(r["spans"].split(",")) | {""}


def test_unrepeated_texts(spark, folder):
    rows = documents(7)
    got = {r["doc_id"]: tuple(r)[1:] for r in reports.unrepeated_texts(spark, folder(rows)).collect()}
    assert got == {r[0]: (words, gone, sha256(kept)) for r, (words, gone, kept) in zip(rows, brute_force(rows))}


def test_near_copies_by_fingerprint(spark, folder):
    rows = documents(8)
    ids, prints = [r[0] for r in rows], [slow_fingerprint(r[1]) for r in rows]
    got = {r["doc_id"]: tuple(r)[1:] for r in reports.near_copies_by_fingerprint(spark, folder(rows)).collect()}
    assert got == {i: (f"{p:016x}", root) for i, p, root in zip(ids, prints, slow_groups(ids, prints))}
