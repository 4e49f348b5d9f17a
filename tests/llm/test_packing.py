import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from foodlens.llm import packing
from tests.llm.rows import SCHEMA, documents, frame

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(pieces, rows, length=4096):
    tokenizer = Tokenizer.from_file(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        at = 0
        for p in sorted(by_doc[doc_id], key=lambda p: p["start"]):
            part = np.array(ids[at:at + p["length"]], "<u4")
            assert (p["start"], p["doc_tokens"], p["ids_crc32"]) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += p["length"]
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= length
    return sum(p["length"] for p in pieces) / (length * len(by_sequence))


def test_pieces_hold_every_id_once(spark):
    rows = documents(3)
    rows.append((1_000_001, "<|endoftext|> can't STOP 12 é É", None, None, None))
    check(packing.pack(frame(spark, rows), PATH, 2).collect(), rows)


def test_part_of_a_batch():
    """Texts that are a slice of a longer array."""
    with open(PATH, encoding="utf-8") as file:
        definition = file.read()
    texts = pa.array(["ÜBER x", "Ça VA", None, "ñ Ñ"])
    ids, counts = packing.token_ids(texts[1:], definition, 2)
    assert [packing.token_ids(pa.array([t]), definition, 2)[0].tolist() for t in ("Ça VA", None, "ñ Ñ")] == [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]


def test_little_padding(spark):
    rng = random.Random(4)
    rows = [(k, "the " * int(rng.lognormvariate(6, 1)), None, None, None) for k in range(3000)]
    assert check(packing.pack(frame(spark, rows), PATH, 2).collect(), rows) > 0.98


@pytest.mark.parametrize("shape", ["uniform", "one length", "long only"])
def test_plan_uses_up_the_histogram(shape):
    rng = np.random.default_rng(0)
    counts = {"uniform": rng.integers(0, 50, 65), "one length": np.eye(65, dtype=int)[5] * 1000, "long only": np.r_[np.zeros(50, int), rng.integers(0, 9, 15)]}[shape]
    counts[0] = 0
    used = np.zeros(65, int)
    for parts, times in packing.plan(counts):
        assert sum(parts) <= 64 and times > 0
        np.add.at(used, list(parts), times)
    assert (used == counts).all()


def test_ids_and_repeated_rows(spark):
    rows = [(1, "two words"), (1, "two words"), (None, None)]
    got = packing.pack(frame(spark, rows, "doc_id long, text string"), PATH, 2, keep_ids=True).collect()
    assert sorted(len(r["ids"]) for r in got) == [1, 3, 3]
    assert len({(r["sequence_id"], r["offset"]) for r in got}) == 3


def test_empty_table(spark):
    assert packing.pack(frame(spark, [], SCHEMA), PATH, 2).collect() == []


def test_ids_are_those_of_the_whole_text():
    pieces = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|StartOfText|>", "A", "É", "İ", " ", "\n", "\x85", "　", "'S", "12", "́", "语言", "--"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 8))) for _ in range(500)]
    tokenizer = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        definition = file.read()
    for some in (texts, [t for t in texts if "<|" not in t]):
        ids, counts = packing.token_ids(pa.array(some), definition, 2)
        found = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
        assert found == [x.ids + [2] for x in tokenizer.encode_batch(some, add_special_tokens=False)]


def test_new_words_are_encoded_together(monkeypatch):
    """Far fewer texts than words reach the tokenizer, with the same ids."""
    with open(PATH, encoding="utf-8") as file:
        definition = file.read()
    whole, seen = Tokenizer.from_file(PATH), []

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    class Loader:
        from_str = staticmethod(lambda text: Counting(Tokenizer.from_str(text)))

    monkeypatch.setattr("tokenizers.Tokenizer", Loader)
    words = [f"{a}{b}{k}" for k in range(100) for a in ("é", "can't", "\u0301x") for b in ("", "--", "語")]
    ids, lengths = packing._word_ids.__wrapped__(definition)(pa.array([*words, ""]))
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [whole.encode(w, add_special_tokens=False).ids for w in [*words, ""]]
    assert len(seen) < len(words) / 50
