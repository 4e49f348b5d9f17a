import random

from pyspark.sql import functions as F

from foodlens.llm import language
from tests.llm.rows import SCHEMA, frame

WORDS = {"en": "the and of to with that this from over water house which", "de": "der und die nicht über haus wasser schön ein groß",
         "fr": "le les été très avec maison eau où grande pour que"}


def texts(seed, n):
    rng = random.Random(seed)
    return [(k, " ".join(rng.choice(WORDS[lang].split()) for _ in range(rng.choice((8, 60, 600)))), lang, "s", 0)
            for k in range(n) for lang in [rng.choice(sorted(WORDS))]]


def test_held_out_accuracy(spark):
    docs = frame(spark, texts(1, 400))
    network = language.fit(docs, F.col("doc_id") % 4 != 0)
    held = language.predict(docs.filter("doc_id % 4 = 0"), network)
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_rows(spark):
    odd = [(1, None, "en", None, None), (2, "", None, None, None), (3, "12 34 !?", "en", None, None), (4, "the " * 20_000, None, None, None)]
    docs = frame(spark, texts(2, 200) + odd).withColumn("score", F.lit("old"))
    network = language.fit(docs, F.lit(True), sample=150)
    got = {r["doc_id"]: r for r in language.predict(frame(spark, odd), network).collect()}
    assert [(got[k]["lang_pred"], got[k]["score"]) for k in (1, 2, 3)] == [("und", 0.0)] * 3
    assert got[4]["lang_pred"] == "en" and 0 <= got[4]["score"] <= 1
    assert language.predict(docs, network).columns == [*SCHEMA.replace(",", "").split()[::2], "lang_pred", "score"]


def test_nothing_to_learn_from(spark):
    network = language.fit(frame(spark, [], SCHEMA), F.lit(True))
    assert [r["lang_pred"] for r in language.predict(frame(spark, texts(3, 2)), network).collect()] == ["und", "und"]
    assert language.predict(frame(spark, [], SCHEMA), network).collect() == []


def test_other_languages_are_told_apart(spark):
    """Known languages stay, and the same words in another spelling don't."""
    known = texts(5, 300)
    code = str.maketrans("abcdefghijklmnoprstuvw", "qzxjkywvgfbpmtcdhxlrzs")
    network = language.fit(frame(spark, known), F.col("doc_id") % 3 != 0, others=True)
    rows = known + [(-1 - r[0], r[1].translate(code), None, None, None) for r in known if len(r[1]) > 200]
    got = language.predict(frame(spark, rows).filter("doc_id < 0 or doc_id % 3 = 0"), network)
    shares = got.groupBy((F.col("doc_id") < 0).alias("foreign")).agg(F.avg((F.col("lang_pred") == "und").cast("int")).alias("share"))
    assert {r["foreign"]: round(r["share"], 1) for r in shares.collect()} == {False: 0, True: 1}
