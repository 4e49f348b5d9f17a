import random
import re
from collections import Counter

from foodlens.llm import quality_votes
from tests.llm.rows import SCHEMA, documents, frame, sentence

ODD = ["a b c d e f a b c d e", "x " * 9, "x " * 4, "a\n\na\n \na b\na", "#*$%&|<>", "é é one\x0btwo\x1cthree", "\n\n", "a.\r\na.\r\n" * 9]


def plain_measures(text):
    """Words, their characters, symbols, repeated lines and words in repeated runs of five."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    times = Counter(runs)
    covered = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_ones(spark):
    rows = documents(4) + [(-k, t, None, None, None) for k, t in enumerate(ODD, 1)]
    got = {r["doc_id"]: r for r in quality_votes.judge(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for row in rows:
        measured = plain_measures(row[1])
        r = got[row[0]]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == measured, row[1][:80]
        assert r["base_failed"] == (measured[0] < 10 or 100 * measured[4] > 20 * measured[0])
        assert not (r["base_failed"] and r["kept"])


def test_votes_tell_good_texts_from_bad(spark):
    rng = random.Random(5)
    good = [sentence(rng, rng.randrange(20, 200)) + "." for _ in range(200)]
    bad = ["&&& ".join(sentence(rng, 60).split()) for _ in range(15)] + [sentence(rng, 60).upper().replace(" ", "!! ") for _ in range(15)]
    rows = [(k, t, None, None, None) for k, t in enumerate(good + bad)]
    kept = {r["doc_id"] for r in quality_votes.judge(frame(spark, rows)).filter("kept").collect()}
    assert kept == set(range(200))
    only_good = {r["doc_id"] for r in quality_votes.judge(frame(spark, rows[:200])).filter("kept").collect()}
    assert only_good == set(range(200))


def test_accuracies_are_recovered(spark):
    """Made-up votes: three rules that are right in 95, 85 and 75 of 100 cases."""
    rng = random.Random(2)
    rows = []
    for _ in range(4000):
        good = rng.random() < 0.7
        rows.append((tuple(None if rng.random() < 0.1 else good == (rng.random() < right) for right in (0.95, 0.85, 0.75)),))
    weights = quality_votes.weigh(spark.createDataFrame(rows, "votes struct<a: boolean, b: boolean, c: boolean>"))
    assert abs(weights.good - 0.7) < 0.05
    assert all(abs(weights.accuracy[r] - right) < 0.06 for r, right in (("a", 0.95), ("b", 0.85), ("c", 0.75)))


def test_empty_table_and_repeated_rows(spark):
    assert quality_votes.judge(frame(spark, [], SCHEMA)).collect() == []
    rows = [(None, "one two", None, None, None)] * 3 + [(1, None, None, None, None)] * 2
    assert [r["kept"] for r in quality_votes.judge(frame(spark, rows)).collect()] == [False] * 5
