"""Each stage of the pipeline, on made-up documents that bring columns of their own."""

import base64
import random

import pytest

import corpus_pipeline
from tests.llm.rows import frame

# Names that the operators use for what they find.
EXTRA = ["n_words", "n_removed", "secrets", "score", "lang_pred", "fingerprint", "column_0", "id"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join(rng.choice("the and of to with that this from over water house which green under stone river".split()) for _ in range(words))


def table(spark, texts, lang="en"):
    rows = [(k, t, lang, "s", None if t is None else len(t), *(f"{c} of {k}" for c in EXTRA)) for k, t in texts]
    return frame(spark, rows, SCHEMA)


def stage(spark, docs, name):
    """The stage's result by id and text, with the columns it should leave alone checked."""
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    before = {(r["doc_id"], tuple(r[c] for c in EXTRA)) for r in docs.collect()}
    assert all((r["doc_id"], tuple(r[c] for c in EXTRA)) in before for r in rows)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_language(spark):
    clean = [(k, prose(k)) for k in range(60)]
    assert stage(spark, table(spark, [*clean, (90, None), (91, ""), (92, "12 34")]), "language") == sorted(clean, key=str)


def test_near_copies(spark):
    one, other = prose(1), prose(2)
    texts = [(5, one), (3, one), (3, one), (None, one), (7, other), (7, "something else"), (None, "short"), (None, "shorter")]
    assert stage(spark, table(spark, texts), "near copies") == sorted(
        [(3, one), (7, other), (7, "something else"), (None, "short"), (None, "shorter")], key=str)


def test_repeated_passages(spark):
    shared = " ".join(f"w{k}" for k in range(20))
    texts = [(1, f"first {shared}"), (2, f"second {shared} end"), (3, shared), (4, None), (5, "")]
    assert stage(spark, table(spark, texts), "repeated passages") == sorted([(1, f"first {shared}"), (2, "second end"), (4, None), (5, "")], key=str)


def test_secrets(spark):
    """The password is made up."""
    texts = [(1, "so password=hunter2hunter2 it is"), (1, "plain"), (None, None), (2, "")]
    assert stage(spark, table(spark, texts), "secrets") == sorted([(1, "so [secret] it is"), (1, "plain"), (None, None), (2, "")], key=str)


def test_packing(spark):
    docs = table(spark, [(1, prose(1)), (1, prose(1)), (None, None), (2, "")])
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sorted(r["doc_tokens"] for r in rows) == [1, 1, 81, 81]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_no_documents(spark, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, table(spark, []), "").collect() == []


def test_whole_run(spark, scratch_dir):
    secret = base64.b64encode(bytes(range(48))).decode()  # made up
    docs = table(spark, [(k, prose(k)) for k in range(30)] + [(40, prose(3)), (41, f"the house and token={secret} under the stone"), (42, "?!")])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect()} == {*range(30), 41}
