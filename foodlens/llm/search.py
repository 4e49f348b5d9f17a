"""Exact top-k search by BM25 over inverted indexes, one for each shard of the documents.

Document counts, document frequencies and the mean length are those of the
whole corpus, so the scores of all shards compare and the best of all shards
are the best of the corpus. A shard keeps its documents in small blocks of like
length, and each frequent term's largest score in every block. These maxima and
the postings of rare terms bound what a document can reach; blocks in which no
document can be among the best are skipped. The sums are rounded, so what could
be among the best within the rounding error is scored again in full precision.

A sample of the documents is searched first. The k-th result there is a score
that the k best of the corpus reach as well, so a shard returns only what may
be among the best of all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foodlens.llm.text_arrays import find_words, ragged, slices, word_codes
from foodlens.session import checkpoint_root

K1, B = 1.2, 0.75
BLOCK = 8  # documents that share their maxima
# A term is frequent if its postings, times its queries, are more than this share of all documents times all queries.
_FREQUENT = 0.002
_SCORES = 1 << 20  # scores held at a time
_NO_ID = np.iinfo(np.int64).max


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, term, count)`` for the different terms of each text, and the length of each text.

    Terms are words with A-Z lower-cased, known by their 64-bit codes.
    """
    words = find_words(texts, lower=True)
    codes = word_codes(words)
    order = np.lexsort((codes, words.text))
    text, codes = words.text[order], codes[order]
    fresh = np.ones(len(codes), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (codes[1:] != codes[:-1])
    at = np.flatnonzero(fresh)
    return text[at], codes[at].view(np.int64), np.diff(np.append(at, len(codes))), words.counts


class Queries:
    """Sets of terms to search for, and what their results must reach.

    Query ``q`` asks with ``terms[begins[q]:begins[q + 1]]``, places in the
    sorted ``vocabulary``, whose terms weigh ``weights``. Documents that come
    after one with the score ``least[q]`` and the id ``last[q]`` are left out.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.ids, self.begins = ids, np.append(0, np.cumsum(sizes))
        self.vocabulary, first, places = np.unique(terms, return_index=True, return_inverse=True)
        self.weights, self.terms = weights[first], places.astype(np.int32)
        self.least, self.last = np.zeros(len(ids)), np.full(len(ids), _NO_ID)


class Shard:
    """An index over documents with the given ids, for the terms of some queries.

    The postings come by document: its place in ``ids``, the term's place in
    the vocabulary, and the score.
    """

    def __init__(self, queries: Queries, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, score: np.ndarray):
        self.queries, self.ids, self.term, self.score = queries, ids, term, score
        self.doc_begins = np.searchsorted(doc, np.arange(len(ids) + 1))
        n_terms = len(queries.vocabulary)
        self.sizes = np.bincount(term, minlength=n_terms)
        asked = np.bincount(queries.terms, minlength=n_terms)
        frequent = self.sizes * asked > _FREQUENT * len(ids) * len(queries.ids)
        self.column = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.blocks = -(-len(ids) // BLOCK)
        inside = frequent[term]
        self.matrix = np.zeros((frequent.sum(), self.blocks, BLOCK), np.float32)
        self.matrix[self.column[term[inside]], doc[inside] // BLOCK, doc[inside] % BLOCK] = score[inside]
        self.highest = self.matrix.max(axis=2)
        self.sizes[frequent] = 0
        rest = np.flatnonzero(~inside)
        rest = rest[np.argsort(term[rest], kind="stable")]
        self.rest_doc, self.rest_score = doc[rest], score[rest]
        self.rest_begins = np.cumsum(self.sizes) - self.sizes
        # Twice the largest relative error of a sum of that many positive products.
        self.slack = (len(self.matrix) + 8) * 2.0 ** -22

    def search(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, document and score of the ``k`` best documents with a positive score for each query, ties by id."""
        step = max(1, _SCORES // max(len(self.ids), 1))
        asked = np.zeros(len(self.queries.vocabulary), bool)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for start in range(0, len(self.queries.ids), step):
            at, scores = self._rough_scores(start, min(start + step, len(self.queries.ids)), k)
            for query, rough in enumerate(scores, start):
                least, last = self.queries.least[query], self.queries.last[query]
                near = np.flatnonzero((rough > 0) & (rough >= least * (1 - self.slack)))
                if len(near) > k:
                    near = near[rough[near] >= np.partition(rough[near], -k)[-k] * (1 - self.slack)]
                if not len(near):
                    continue
                docs = at[near]
                terms = self.queries.terms[self.queries.begins[query]:self.queries.begins[query + 1]]
                asked[terms] = True
                total = self._scores(docs, asked)
                asked[terms] = False
                order = np.lexsort((self.ids[docs], -total))[:k]
                docs, total = self.ids[docs[order]], total[order]
                kept = (total > least) | ((total == least) & (docs <= last))
                found.append((np.full(kept.sum(), self.queries.ids[query]), docs[kept], total[kept]))
        query, docs, total = map(np.concatenate, zip(*found))
        return query, docs, total

    def _rough_scores(self, start: int, stop: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the best for the queries from ``start`` to ``stop - 1``, and their rounded scores, a row for each query.

        Blocks that can't hold one of the ``k`` best for any of these queries are skipped.
        """
        begins = self.queries.begins[start:stop + 1]
        terms, row = self.queries.terms[begins[0]:begins[-1]], np.repeat(np.arange(stop - start), np.diff(begins))
        column = self.column[terms]
        chosen = np.zeros((stop - start, len(self.matrix)), np.float32)
        chosen[row[column >= 0], column[column >= 0]] = 1
        sizes = self.sizes[terms]
        at = ragged(self.rest_begins[terms], sizes)
        place = np.repeat(row * self.blocks * BLOCK, sizes) + self.rest_doc[at]
        rare = np.bincount(place, self.rest_score[at], (stop - start) * self.blocks * BLOCK).reshape(stop - start, self.blocks, BLOCK)

        most = np.maximum.reduce([rare[:, :, i] for i in range(BLOCK)])
        least = self.queries.least[start:stop, None]
        if self.blocks > k:
            # Each of the k blocks with the highest single contribution of rare terms holds a document that reaches it.
            least = np.maximum(least, np.partition(most, -k, axis=1)[:, -k, None])
        bound = chosen @ self.highest + most
        blocks = np.flatnonzero(((bound > 0) & (bound * (1 + self.slack) >= least * (1 - self.slack))).any(axis=0))
        scores = chosen @ np.take(self.matrix, blocks, axis=1).reshape(len(self.matrix), len(blocks) * BLOCK)
        scores += np.take(rare, blocks, axis=1).reshape(scores.shape)
        return (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel(), scores

    def _scores(self, docs: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Scores in full precision; terms are added in the same order in every shard, so equal texts score the same."""
        sizes = self.doc_begins[docs + 1] - self.doc_begins[docs]
        at = ragged(self.doc_begins[docs], sizes)
        return np.add.reduceat(self.score[at] * asked[self.term[at]], np.cumsum(sizes) - sizes)


def search(docs: DataFrame, queries: Column, k: int = 10, block_terms: int = 4_000_000, shard_docs: int = 10_000,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row where ``queries`` holds, the ``k`` documents most like it: ``query_id, rank, doc_id, score``.

    A row asks with all different terms of its whole text, each counted once.
    All documents are searched, the row itself included; ties go to the smaller
    id. Queries are sent to the shards in blocks of about ``block_terms`` terms,
    which bounds what is broadcast to some 80 MB. With n shards of about ``shard_docs`` documents,
    one document in sqrt(n) is searched first, so that a query gets some
    ``k * sqrt(n)`` rows from all shards and not ``k * n``. Null ids neither
    ask nor answer; null and empty texts have no terms.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), queries.alias("asks"))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, term, _, lengths = term_counts(part["text"])
                found, times = np.unique(term, return_counts=True)
                # The row without a term carries the number of documents and of words.
                yield pa.RecordBatch.from_arrays([pa.array([None, *found.tolist()], pa.int64()), pa.array(np.append(len(lengths), times)),
                                                  pa.array(np.append(lengths.sum(), 0 * times))], ["term", "docs", "words"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, term, _, _ = term_counts(part["text"])
                yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(text)), pa.array(term)], ["query_id", "term"])

    known = texts.select("text").mapInArrow(count_terms, "term long, docs long, words long").groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("words").alias("words")).checkpoint()
    corpus = known.filter("term is null").first()
    if corpus is None:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    total, mean = corpus["docs"], max(corpus["words"] / corpus["docs"], 1e-9)
    rarity = F.log(1 + (F.lit(total) - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    asked = texts.filter("asks").select("id", "text").mapInArrow(ask, "query_id long, term long").distinct()
    asked = (asked.join(known.filter("term is not null").select("term", rarity.alias("weight")), "term")
             .groupBy("query_id").agg(F.collect_list(F.struct("term", "weight")).alias("terms")).checkpoint())
    n_terms = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(n_terms // block_terms + 1)))
    step = round((total / shard_docs) ** 0.5)
    sample = None
    if step > 1:
        sample = texts.filter(F.pmod(F.xxhash64("id"), F.lit(step)) == 0).repartition(total // step // shard_docs + 1).checkpoint()
    found = docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    for row in asked.select("block").distinct().orderBy("block").collect():
        found = found.unionByName(_search_block(texts, sample, asked.filter(F.col("block") == row["block"]), mean, k))
    return found


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order))


def _search_block(texts: DataFrame, sample: DataFrame | None, asked: DataFrame, mean: float, k: int) -> DataFrame:
    """The best documents for one block of queries."""
    rows = asked.select("query_id", "terms.term", "terms.weight").orderBy("query_id").toArrow()
    queries = Queries(rows["query_id"].to_numpy(), np.array([len(x) for x in rows["term"]], np.int64),
                      rows["term"].combine_chunks().flatten().to_numpy(), rows["weight"].combine_chunks().flatten().to_numpy())
    if sample is not None:
        reached = _search_shards(sample, queries, mean, k).filter(F.col("rank") == k).toArrow()
        at = np.searchsorted(queries.ids, reached["query_id"].to_numpy())
        queries.least[at], queries.last[at] = reached["score"].to_numpy(), reached["doc_id"].to_numpy()
    return _search_shards(texts, queries, mean, k)


def _search_shards(texts: DataFrame, queries: Queries, mean: float, k: int) -> DataFrame:
    """Index every shard, ask it all queries and merge what the shards find.

    The result is written down at once, so that the driver and the executors
    hold the queries of one block only.
    """
    shared = texts.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = shared.value.vocabulary, shared.value.weights
        for batch in batches:
            batch = batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
            found, first = [], 0
            for part in slices(batch, "text"):
                text, term, times, lengths = term_counts(part["text"])
                at = np.minimum(np.searchsorted(vocabulary, term), len(vocabulary) - 1)
                wanted = vocabulary[at] == term
                text, at, times = text[wanted], at[wanted], times[wanted]
                found.append((text + first, at, weights[at] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[text] / mean))))
                first += part.num_rows
            if found:
                shard = Shard(shared.value, batch["id"].to_numpy(), *map(np.concatenate, zip(*found)))
                yield pa.RecordBatch.from_arrays([*map(pa.array, shard.search(k))], ["query_id", "doc_id", "score"])

    found = _ranked(texts.select("id", "text").mapInArrow(run, "query_id long, doc_id long, score double"))
    found = found.filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score").checkpoint()
    shared.destroy()
    return found
