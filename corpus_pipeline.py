"""Prepare the documents of a folder for language-model training.

Five stages, each written as Parquet before the next one reads it: drop
texts in no known language, keep one document of each group of near copies,
cut passages that an earlier document holds, mask credentials, and pack what
is left into sequences of 4096 tokens. Columns that the documents have
beside the usual ones come through all stages but the last unchanged,
whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodlens.llm import language, near_copies, packing, passages, secrets
from foodlens.session import scratch_path

ID, TEXT = "id", "text"
LEAST_FOREIGN = 0.7  # how sure the network must be that a text is in none of the languages


def _by_place(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change`` applied to ``docs`` with every column but the id and the text named by its place.

    Operators add columns of their own, which then can't clash with any that
    the documents bring along. ``n_chars`` follows a changed text.
    """
    place = {name: f"column_{k}" for k, name in enumerate(docs.columns)} | {"doc_id": ID, "text": TEXT}
    changed = change(docs.toDF(*(place[name] for name in docs.columns)))
    return changed.select(*(F.length(TEXT).cast("long").alias(name) if name == "n_chars" else F.col(place[name]).alias(name) for name in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those surely in none of the languages that ``lang`` names.

    A text shorter than what the network reads at once is too short to be sure.
    """
    network = language.fit(docs.select("doc_id", "text", "lang"), F.lit(True), others=True)
    if not network.languages:
        return docs
    in_doubt = (F.col("score") > 0) & ((F.col("score") < LEAST_FOREIGN) | (F.length(TEXT) < language.WINDOW))
    known = (F.col("lang_pred") != language.UNKNOWN) | in_doubt
    return _by_place(docs, lambda rows: language.predict(rows, network).filter(known))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked, that of the smallest id."""
    return _by_place(docs, lambda rows: near_copies.drop_near_copies(rows, shingle=3, max_bits=2, id_col=ID))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove 13-word passages that an earlier document holds; documents left empty by that go."""
    return _by_place(docs, lambda rows: passages.remove_repeated_passages(rows, window=13, id_col=ID, keep_layout=True)
                     .filter("n_removed = 0 or n_removed < n_words"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return _by_place(docs, lambda rows: secrets.scan(rows, replace=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet`` and return what the last one wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{written}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
