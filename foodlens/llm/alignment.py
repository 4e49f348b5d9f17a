"""Align two tokenizers on the same texts, and count which of their tokens go together.

Text is encoded by a byte-level BPE (side A) and by a SentencePiece model
(side B), with a space in front. Where tokens of both sides end at the same
byte the text is cut; the tokens between two cuts form a group, and all A and
B tokens of a group are linked.

The cuts of a whole batch are found in lockstep: one array holds an A and a B
pointer for every stretch of text, and each step moves the pointer that lags
behind, or both where they meet. Stretches that end leave the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foodlens.llm.text_arrays import ragged, slices, string_array, text_bytes

_STRETCH = 16  # words that one pair of pointers goes through
_AT_ONCE = 1000  # words encoded as one text
_SPACE = "▁"
_MARKS = ("", ",", "|", ";")


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible ones themselves, the rest from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenPair:
    """Both tokenizers; ``a_size`` and ``b_size`` give the bytes of each token."""

    def __init__(self, a_definition: str, b_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(a_definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b_model)
        alphabet = byte_alphabet()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, k in self.a.get_vocab().items():
            self.a_bytes[k] = bytes(alphabet[c] for c in token) if alphabet.keys() >= set(token) else token.encode()
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [b"" if self.b.is_unknown(k) or self.b.is_control(k) else bytes([int(p[3:5], 16)]) if self.b.is_byte(k)
                        else p.replace(_SPACE, " ").encode() for k, p in enumerate(pieces)]
        self.a_size, self.b_size = (np.array([*map(len, x)]) for x in (self.a_bytes, self.b_bytes))
        # Words may be encoded apart from each other unless a piece reaches from one into the next.
        self.by_word = not any(_SPACE in p.lstrip(_SPACE) for p in pieces)
        # Every id as decimal text, followed by each of the marks.
        most = max(len(pieces), len(self.a_bytes))
        self.listing = pa.array([f"{k}{mark}" for k in range(most) for mark in _MARKS], pa.large_string())

    def _encode(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """A's and B's ids of texts that begin with a space; None if the tokens' bytes aren't those of the text."""
        found = []
        b_ids = self.b.encode([t[1:] for t in texts], num_threads=1)
        for text, a, b in zip(texts, self.a.encode_batch_fast(texts, add_special_tokens=False), b_ids):
            a, whole = a.ids, text.encode()
            same = b"".join(map(self.a_bytes.__getitem__, a)) == whole == b"".join(map(self.b_bytes.__getitem__, b))
            found.append((a, b) if same else None)
        return found

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A's ids of all words and how many each has, then B's; none for words that aren't given back.

        Many words are encoded as one text, which ends where white space would meet the next word.
        """
        data, offsets = text_bytes(words)
        ends_text = _follows_space(data)[offsets[1:]] | (np.arange(1, len(words) + 1) % _AT_ONCE == 0) | (not self.by_word)
        ends_text[-1:] = True
        opens = np.append(0, np.flatnonzero(ends_text) + 1)
        size = np.diff(offsets)
        sides: tuple[list[list[int]], list[list[int]]] = ([], [])
        for k, ids in enumerate(self._encode(string_array(data, offsets[opens]).to_pylist())):
            apart = [ids] if ids else self._encode(words[opens[k]:opens[k + 1]].to_pylist())
            if not ids:
                size[opens[k]:opens[k + 1]][[x is None for x in apart]] = 0
            for side, found in zip(sides, zip(*filter(None, apart))):
                side += found
        ends, out = np.cumsum(size), []
        for side, sizes in zip(sides, (self.a_size, self.b_size)):
            ids = np.fromiter(chain.from_iterable(side), np.int64, sum(map(len, side)))
            out += [ids, np.diff(np.searchsorted(np.cumsum(sizes[ids]), ends, "right"), prepend=0)]
        return tuple(out)


@lru_cache(maxsize=1)
def _token_pair(a_definition: str, b_model: bytes) -> TokenPair:
    return TokenPair(a_definition, b_model)


def _follows_space(data: np.ndarray) -> np.ndarray:
    """For every place in UTF-8 text, its end too, whether white space may lie before it.

    That is never missed, but some other characters count as white space as well.
    """
    before = np.concatenate([np.full(3, 32, np.uint8), data])
    third, second, last = before[:-2], before[1:-1], before[2:]
    return (last <= 32) | ((second == 0xC2) & ((last == 0x85) | (last == 0xA0))) | ((last > 127) & (third >= 0xE1) & (third <= 0xE3))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts that begin with a space may be cut: before the spaces between two words, and where a text begins."""
    cut = (data == 32) & ~_follows_space(data)[:-1]
    solid = np.append(-1, np.flatnonzero(data != 32))
    last = solid[np.searchsorted(solid, offsets[1:]) - 1]  # each text's last character that isn't a space
    late = np.flatnonzero(cut)
    cut[late[late > last[np.searchsorted(offsets, late, "right") - 1]]] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, stretches: np.ndarray) -> np.ndarray:
    """The groups of all stretches: rows ``first A token, A token after the last, first B token, B token after the last``.

    ``a_ends`` and ``b_ends`` say at which byte each token ends; ``stretches``
    (4, n) holds each stretch's first A and B tokens and those after its last.
    """
    a, b, a_stop, b_stop = stretches
    state = np.stack([a, b, a, b, a_stop])  # pointers, first tokens of the open group, end
    groups = []
    while state.shape[1]:
        a, b = state[:2]
        at_a, at_b = a_ends[a], b_ends[b]
        state[0] += at_a <= at_b
        state[1] += at_b <= at_a
        cut = np.flatnonzero(at_a == at_b)
        done = state[:, cut]
        groups.append(done[[2, 0, 3, 1]])
        state[2:4, cut] = done[:2]
        if (done[0] == done[4]).any():
            state = state[:, state[0] < state[4]]
    groups = np.concatenate(groups, 1) if groups else np.zeros((4, 0), np.int64)
    return groups[:, np.argsort(groups[0])]


def _runs(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of their weights (or their number)."""
    if weights is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(first):
        return keys, np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys))) if weights is None else np.add.reduceat(weights, first)


def _align(texts: pa.Array, pair: TokenPair) -> tuple[dict[str, np.ndarray | pa.Array], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The columns for some texts; then for every text and distinct id pair in it: text, the pair's place in the list of
    pairs, number of links; and that list."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
    data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), texts, spaced))
    starts = word_starts(data, offsets) if pair.by_word else offsets[:-1][np.diff(offsets) > 0]
    words = string_array(data, np.append(starts, len(data))).dictionary_encode()
    a, a_count, b, b_count = pair.encode(words.dictionary)
    word = words.indices.to_numpy().astype(np.int64)
    text_of = np.searchsorted(offsets, starts, "right") - 1
    spoiled = np.zeros(len(texts), bool)
    spoiled[text_of[a_count[word] == 0]] = True
    word, text_of = word[~spoiled[text_of]], text_of[~spoiled[text_of]]
    a, b = (side[ragged((np.cumsum(n) - n)[word], n[word])] for side, n in ((a, a_count), (b, b_count)))
    a_count, b_count = a_count[word], b_count[word]

    opens = np.flatnonzero((np.arange(len(text_of)) - np.searchsorted(text_of, text_of)) % _STRETCH == 0)
    bounds = [np.append(np.append(0, np.cumsum(n))[opens], n.sum()) for n in (a_count, b_count)]
    a0, a1, b0, b1 = lockstep(np.cumsum(pair.a_size[a]), np.cumsum(pair.b_size[b]),
                              np.stack([bounds[0][:-1], bounds[1][:-1], bounds[0][1:], bounds[1][1:]]))
    group_text = np.repeat(text_of, a_count)[a0]
    group_a, group_b = (np.repeat(np.arange(len(a0)), n) for n in (a1 - a0, b1 - b0))

    # All tokens in the order of the listing: a group's A tokens, then its B tokens.
    listed = np.empty(len(a) + len(b), np.int64)
    listed[np.arange(len(a)) + b0[group_a]], listed[np.arange(len(b)) + a1[group_b]] = a * len(_MARKS) + 1, b * len(_MARKS) + 1
    last = np.flatnonzero(np.append(group_text[1:] != group_text[:-1], True)[:len(a0)])
    listed[a1 + b0 - 1] += 1
    listed[a1 + b1 - 1] += 2
    listed[(a1 + b1 - 1)[last]] -= 3
    listing, ends = text_bytes(pair.listing.take(pa.array(listed)))
    text_ends = np.zeros(len(texts) + 1, np.int64)
    text_ends[group_text[last] + 1] = ends[(a1 + b1)[last]]

    # A long run of one character can be a single group. Then each group's ids are taken once, with their number.
    keys_a, keys_b = group_a << 32 | a, group_b << 32 | b
    n_links = (a1 - a0) * (b1 - b0)
    times = None
    if n_links.max(initial=0) > 1000:
        (keys_a, times_a), (keys_b, times_b) = _runs(keys_a), _runs(keys_b)
    per_group = np.bincount(keys_b >> 32, minlength=len(a0))
    partners = per_group[keys_a >> 32]
    at_b = ragged((np.cumsum(per_group) - per_group)[keys_a >> 32], partners)
    if n_links.max(initial=0) > 1000:
        times = np.repeat(times_a, partners) * times_b[at_b]
    codes = np.repeat(keys_a & 0xFFFFFFFF, partners) * len(pair.b_bytes) + (keys_b[at_b] & 0xFFFFFFFF)
    most = len(pair.a_bytes) * len(pair.b_bytes)
    seen, links = _runs(np.repeat(group_text[keys_a >> 32], partners) * most + codes, times)
    text, codes = np.divmod(seen, most)
    distinct, _ = _runs(codes)

    def count(text: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text, weights, minlength=len(texts)).astype(np.int64)

    columns = {"n_a": count(text_of, a_count), "n_b": count(text_of, b_count), "n_groups": count(group_text),
               "n_links": count(group_text, n_links), "groups": string_array(listing, np.maximum.accumulate(text_ends))}
    return columns, text, np.searchsorted(distinct, codes), links, distinct // len(pair.b_bytes) << 32 | distinct % len(pair.b_bytes)


def _packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    ends = np.append(0, np.cumsum(counts)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def align(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs`` its id, the numbers of tokens (``n_a``, ``n_b``), groups and links, and the ``groups``.

    Groups are listed as ``a1,a2|b1;a3|b2,b3``. A text that is null or empty,
    or that either side doesn't give back byte by byte, has no tokens and an
    empty listing. The other columns are for pair_counts and count_links:
    texts are aligned in blocks, and a block's first row lists its id pairs.
    """
    context = docs.sparkSession.sparkContext
    with open(a_path, encoding="utf-8") as a_file, open(b_path, "rb") as b_file:
        files = context.broadcast((a_file.read(), b_file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, text_col):
                columns, text, place, links, pairs = _align(part[text_col], _token_pair(*files.value))
                per_text = np.bincount(text, minlength=part.num_rows)
                first = np.zeros(part.num_rows, np.int64)
                first[0] = len(pairs)
                yield pa.RecordBatch.from_arrays(
                    [part[id_col], *(pa.array(c) for c in columns.values()), pa.array(np.full(part.num_rows, block)),
                     _packed(place.astype("<u4"), per_text), _packed(links.astype("<u4"), per_text),
                     _packed(pairs.astype("<i8"), first), _packed(np.bincount(place, minlength=len(pairs)).astype("<u4"), first)],
                    [id_col, *columns, "block", "block_pairs", "pair_links", "pairs", "pair_texts"])
                block += 1

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, block long, "
             "block_pairs binary, pair_links binary, pairs binary, pair_texts binary")


def _block_pairs(aligned: DataFrame) -> DataFrame:
    """``block, a_id, b_id, texts``: how many texts of each block hold an id pair linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pairs = np.frombuffer(batch["pairs"][row].as_py(), "<i8")
                texts = np.frombuffer(batch["pair_texts"][row].as_py(), "<u4").astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pairs), batch["block"][row].as_py())), pa.array((pairs >> 32).astype(np.int32)),
                     pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(texts)], ["block", "a_id", "b_id", "texts"])

    return (aligned.filter(F.octet_length("pairs") > 0).select("block", "pairs", "pair_texts")
            .mapInArrow(run, "block long, a_id int, b_id int, texts long"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a_id, b_id, texts``: in how many texts the two ids are linked."""
    return _block_pairs(aligned).groupBy("a_id", "b_id").agg(F.sum("texts").alias("texts"))


def count_links(aligned: DataFrame) -> DataFrame:
    """The rows of ``aligned`` with ``n_best`` and ``count_sum`` in place of the columns kept for this.

    A link's count is the number of texts that hold its id pair linked.
    ``count_sum`` adds the counts of a text's links; ``n_best`` is how many of
    them have the highest count of any pair with their A id. ``aligned`` is
    read several times, so it should be stored or checkpointed.
    """
    inner = ("block_pairs", "pair_links", "pairs", "pair_texts")
    counts = pair_counts(aligned).withColumn("best", F.col("texts") == F.max("texts").over(Window.partitionBy("a_id")))
    known = _block_pairs(aligned).drop("texts").join(counts, ["a_id", "b_id"])
    docs = aligned.drop("pairs", "pair_texts")
    result = aligned.drop("block", *inner).withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).schema

    def add(part: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by([("a_id", "ascending"), ("b_id", "ascending")])
        place, links = (np.frombuffer(b"".join(part[c].to_pylist()), "<u4").astype(np.int64) for c in ("block_pairs", "pair_links"))
        ends = np.append(0, np.cumsum(pc.binary_length(part["block_pairs"]).to_numpy() // 4))
        for name, worth in (("n_best", pairs["best"]), ("count_sum", pairs["texts"])):
            total = np.append(0, np.cumsum(links * worth.to_numpy().astype(np.int64)[place]))
            part = part.append_column(name, pa.array(np.diff(total[ends])))
        return part.select(result.names)

    return docs.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(add, result)
