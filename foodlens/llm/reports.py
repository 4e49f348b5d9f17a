"""The corpus operators applied to a folder of tables, with the parameters used in production.

Each function takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``.
Tokenizer files are read from the folder in the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodlens.llm import (alignment, archives, byte_pairs, language, near_copies, packing, passages, phrases, quality_votes, search,
                          secrets, url_filter, whitening)
from foodlens.session import checkpoint_root, scratch_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    return packing.pack(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), end_id=2)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 50, by BM25 over all documents."""
    return search.search(_documents(spark, folder), F.col("doc_id") % 50 == 0, k=10)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network that has seen two thirds of the labels."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = language.fit(docs, ~held_out)
    return (language.predict(docs.select("doc_id", "text"), network)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into packaged web archives and list the records read back from them."""
    path = scratch_path(spark, "archives")
    archives.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return archives.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's address."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_filter.judge(pages).select("page_id", "host", "path", "rule", "verdict", "block_score")


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and how near it is to those of an edited version and the next document."""
    found = phrases.compare_with_next(_documents(spark, folder))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                        "near_edited", "near_next")


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat 13-word passages of earlier ones, and a digest of the rest."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return passages.remove_repeated_passages(docs, window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in every document: counts of the pattern matches, a digest of them, and all spans."""
    found = secrets.scan(_documents(spark, folder).select("doc_id", "text"))

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"

    counts = [F.expr(f"cast(size(filter(secrets, x -> x.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.expr(
        f"sha2({listed('''filter(secrets, x -> x.kind in ('assign', 'access', 'hex'))''')}, 256)").alias("base_sha256"),
        F.expr(listed("secrets")).alias("spans"))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the bytes decoded from them, as digests."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode(_documents(spark, folder).select("doc_id", "text"), ranks)
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the first document of its group of near copies."""
    found = near_copies.near_copy_groups(_documents(spark, folder), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four main directions of all, scaled to unit variance, one row for each direction."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    fitted = whitening.fit(rows, components=4)
    place = F.posexplode("whitened").alias("place", "whitened")
    shares = F.array(*(F.lit(float(x)) for x in (fitted.explained if fitted else [0.0])))
    return (whitening.whiten(rows, fitted).select("vec_id", F.expr("try_cast(deviation as bigint)").alias("deviation"), place)
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("place")).alias("explained"),
                    F.lit(fitted.identity_error if fitted else None).cast("double").alias("identity_error")))


def voted_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to learn from, by the weighed votes of several rules."""
    return quality_votes.judge(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document, and how usual its links are in the corpus."""
    checkpoint_root(spark)
    aligned = alignment.align(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.count_links(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256").checkpoint())
