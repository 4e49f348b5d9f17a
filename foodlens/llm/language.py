"""Language identification by a convolutional network over bytes.

The network reads a window of bytes: an embedding for each byte value,
filters of several widths, the largest response of each filter, and a softmax
over the languages. It is trained in numpy on a bounded sample of labelled
texts. A text's prediction is the mean over all its windows, the last one
filled up with spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodlens.llm.text_arrays import ASCII_LOWER, slices, text_bytes

WINDOW = 256
UNKNOWN = "und"
_WIDTHS = (2, 3, 4)
_FILTERS = 8
_EMBEDDING = 8


@dataclass
class ByteNetwork:
    """``embedding`` (256, E); ``filters`` (4 E, F), zero where a filter is narrower; ``bias``; ``output`` (F + 1, languages)."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For windows (n, WINDOW) of bytes: what the filters read (n, positions, 4 E), and their responses."""
        coded = self.embedding[windows]
        n, width = coded.shape[:2]
        reach = max(_WIDTHS)
        flat = np.ascontiguousarray(coded).reshape(n, width * _EMBEDDING)
        read = np.lib.stride_tricks.sliding_window_view(flat, reach * _EMBEDDING, axis=1)[:, ::_EMBEDDING]
        read = np.ascontiguousarray(read)
        return read, read.reshape(-1, read.shape[2]) @ self.filters

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for k in range(0, len(windows), 64):
            part = windows[k:k + 64]
            _, found = self.responses(part)
            pooled = np.maximum(found.reshape(len(part), -1, found.shape[1]).max(1) + self.bias, 0)
            out[k:k + 64] = _softmax(pooled @ self.output[:-1] + self.output[-1])
        return out


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text cut into windows, and the number of windows of each text (at least one)."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    number = np.maximum(-(-sizes // WINDOW), 1)
    starts = (np.cumsum(number) - number) * WINDOW
    out = np.full(int(number.sum()) * WINDOW, 32, np.uint8)
    if len(data):
        out[np.arange(len(data)) + np.repeat(starts - offsets[:-1], sizes)] = ASCII_LOWER[data]
    return out.reshape(-1, WINDOW), number


def foreign(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The windows in made-up languages: each with some letters exchanged, in every fourth one all of them for any bytes."""
    out = np.empty_like(windows)
    for k, window in enumerate(windows):
        code = np.arange(256)
        if k % 4:
            some = rng.choice(26, rng.integers(8, 27), replace=False)
            code[97 + np.sort(some)] = 97 + some
        else:
            code[97:123] = rng.permutation(np.arange(97, 256))[:26]
            code[128:] = 128 + rng.permutation(128)
        out[k] = code[window]
    return out


def train(texts: list[str], labels: list[str], rounds: int = 4, rate: float = 0.01, seed: int = 7, others: bool = False) -> ByteNetwork:
    """Fit the network by gradient descent (Adam) on the windows of the given texts, languages weighted alike.

    With ``others`` it also learns to tell these languages from others, made
    up from the same texts, and calls such text ``und``.
    """
    if not texts:
        return ByteNetwork([], *(np.zeros((1, 1), np.float32),) * 4)
    languages = sorted(set(labels))
    windows, number = windows_of(pa.array(texts, pa.large_string()))
    truth = np.repeat(np.searchsorted(languages, labels), number)
    rng = np.random.default_rng(seed)
    if others:
        made = foreign(windows[rng.choice(len(windows), max(64, len(windows) // len(languages)))], rng)
        windows, truth = np.concatenate([windows, made]), np.append(truth, np.full(len(made), len(languages)))
        languages = [*languages, UNKNOWN]
    filters = len(_WIDTHS) * _FILTERS
    mask = np.zeros((max(_WIDTHS) * _EMBEDDING, filters), np.float32)
    for k, width in enumerate(_WIDTHS):
        mask[:width * _EMBEDDING, k * _FILTERS:(k + 1) * _FILTERS] = 1
    shapes = [(256, _EMBEDDING), mask.shape, (filters,), (filters + 1, len(languages))]
    values = [rng.normal(0, s, shape).astype(np.float32) for s, shape in zip((0.5, 0.3, 0.01, 0.2), shapes)]
    values[1] *= mask
    slopes, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    weight = (1 / np.maximum(np.bincount(truth, minlength=len(languages)), 1))[truth]
    steps = rounds * max(1, -(-len(windows) // 64))
    for step in range(1, steps + 1):
        at = rng.choice(len(windows), 64, p=weight / weight.sum())
        net = ByteNetwork(languages, *values)
        read, found = net.responses(windows[at])
        found = found.reshape(len(at), -1, filters)
        where = found.argmax(1)
        pooled = np.take_along_axis(found, where[:, None], 1)[:, 0] + values[2]
        active = np.maximum(pooled, 0)
        error = _softmax(active @ values[3][:-1] + values[3][-1])
        error[np.arange(len(at)), truth[at]] -= 1
        error /= len(at)
        back = (error @ values[3][:-1].T) * (pooled > 0)
        best = read[np.arange(len(at))[:, None], where]
        by_filter = np.einsum("nf,nfe->ef", back, best) * mask
        by_byte = np.zeros_like(values[0])
        spread = (back[:, :, None] * values[1].T[None]).reshape(len(at), filters, max(_WIDTHS), _EMBEDDING)
        for shift in range(max(_WIDTHS)):
            np.add.at(by_byte, windows[at][np.arange(len(at))[:, None], where + shift], spread[:, :, shift])
        for v, slope, square, g in zip(values, slopes, squares, (by_byte, by_filter, back.sum(0), np.vstack([active.T @ error, error.sum(0)]))):
            slope += 0.1 * (g - slope)
            square += 0.01 * (g * g - square)
            v -= rate * (slope / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    return ByteNetwork(languages, *values)


def fit(docs: DataFrame, labelled: Column, sample: int = 2000, text_col: str = "text", lang_col: str = "lang",
        id_col: str = "doc_id", chars: int = 4096, others: bool = False) -> ByteNetwork:
    """Train on at most ``sample`` texts of the rows where ``labelled`` holds, shared equally among the languages
    and drawn by a hash of each row.

    Of a text longer than ``chars`` a stretch from its middle is learned from.
    Null texts and null languages teach nothing. See train for ``others``.
    """
    rows = docs.filter(labelled & F.col(lang_col).isNotNull()).withColumnRenamed(lang_col, "_lang")
    counts = {r["_lang"]: r["count"] for r in rows.groupBy("_lang").count().orderBy(F.desc("count"), "_lang").limit(sample).collect()}
    if not counts:
        return train([], [])
    share = max(1, sample // len(counts))
    draw = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 40)) / float(1 << 40)
    chance = F.coalesce(*(F.when(F.col("_lang") == x, F.lit(min(1.0, share / n))) for x, n in counts.items()), F.lit(0.0))
    drawn = (rows.filter(F.col(text_col).isNotNull()).withColumn("_draw", draw).filter(F.col("_draw") < chance)
             .select("_lang", "_draw", F.expr(f"substring(`{text_col}`, greatest(1, cast((length(`{text_col}`) - {chars}) / 2 as int)), {chars})").alias("_part"))
             .distinct().orderBy("_draw", "_lang", "_part").limit(sample).collect())
    return train([r["_part"] for r in drawn], [r["_lang"] for r in drawn], others=others)


def predict(docs: DataFrame, network: ByteNetwork, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred`` and its probability ``score``.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when the network has learned no language. Existing columns of
    the two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                letters = pc.fill_null(pc.match_substring_regex(part[text_col], r"\p{L}"), False)
                if network.languages:
                    windows, number = windows_of(part[text_col])
                    mean = np.add.reduceat(network.probabilities(windows), np.cumsum(number) - number) / number[:, None]
                    best = mean.argmax(1)
                    names, score = pa.array(network.languages).take(pa.array(best)), pa.array(np.clip(mean.max(1), 0, 1).astype(float))
                else:
                    letters = pa.array([False] * part.num_rows)
                    names, score = pa.array([UNKNOWN] * part.num_rows), pa.array([0.0] * part.num_rows)
                yield part.append_column("lang_pred", pc.if_else(letters, names, UNKNOWN)).append_column("score", pc.if_else(letters, score, 0.0))

    schema = docs.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    return docs.mapInArrow(run, schema)
