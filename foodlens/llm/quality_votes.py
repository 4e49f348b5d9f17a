"""Judge the quality of texts by rules that vote, weighed by how well they agree.

Each rule calls a text good, calls it bad or abstains. No rule decides alone:
expectation-maximisation estimates how often each rule is right, from nothing
but the votes, and gives each text the probability of being good. Everything runs as built-in Spark functions.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foodlens.session import checkpoint_root

_SPACE = r"[\\x20\\x09-\\x0D]"

# What is measured on a text t; words w, their number n and the lines with a word l are found once.
_MEASURES = r"""
    cast(n as bigint) as n_words,
    cast(length(array_join(w, '')) as bigint) as word_chars,
    cast(regexp_count(t, '[#*$%&|<>]') as bigint) as n_symbols,
    cast(size(l) - size(array_distinct(l)) as bigint) as n_dup_lines,
    cast({repeated} as bigint) as n_repeat_words,
    cast(size(l) as bigint) as n_lines,
    cast(regexp_count(t, '[A-Z]') as bigint) as n_capitals,
    cast(regexp_count(t, '[!?]') as bigint) as n_calls,
    cast(regexp_count(t, '[^\\p{{L}}\\p{{M}}\\p{{N}}\\x20\\x09-\\x0D.,]') as bigint) as n_marks"""

# A rule's name, when it calls a text bad, and when it calls it good; otherwise it abstains.
# A defect speaks against a text, but that a text lacks one defect says little for it.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "false"),
    "letters": ("n_marks > 0.08 * word_chars", "n_marks < 0.04 * word_chars"),
    "repeated_words": ("n_repeat_words > 0.15 * n_words", "false"),
    "repeated_lines": ("n_dup_lines > 0.3 * n_lines", "false"),
    "word_length": ("word_chars < 2.5 * n_words or word_chars > 15 * n_words", "false"),
    "capitals": ("n_capitals > 0.4 * word_chars", "false"),
    "exclamations": ("n_calls > 0.3 * n_words", "false"),
}
LEAST_WORDS = 10  # rules abstain on shorter texts


def _let(value: str, name: str, result: str) -> str:
    """SQL for ``result`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def _repeated(window: int) -> str:
    """SQL for the number of words that lie in runs of ``window`` words found twice or more.

    Runs are compared by a 64-bit hash. They are sorted only where two are equal.
    """
    run = ", ".join(f"w[i + {k}]" for k in range(window))
    same = "filter(s, (x, k) -> x.h <=> get(s, k - 1).h or x.h <=> get(s, k + 1).h)"
    covered = f"aggregate(transform(p, (x, k) -> least({window}, coalesce(get(p, k + 1) - x, {window}))), 0, (a, b) -> a + b)"
    places = _let("array_sort(transform(h, (x, i) -> struct(x as h, i as i)))", "s", f"array_sort(transform({same}, x -> x.i))")
    return f"""case when n < {window} then 0 else {_let(f"transform(sequence(0, n - {window}), i -> xxhash64({run}))", "h",
        f"case when size(array_distinct(h)) = size(h) then 0 else {_let(places, 'p', covered)} end")} end"""


def measure(text_col: str = "text", window: int = 5) -> Column:
    """A struct of counts for a text; null counts as empty."""
    counts = f"struct({_MEASURES.format(repeated=_repeated(window))})"
    lines = f"filter(split(t, '\\n'), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]')"
    words = f"array_remove(split(t, '{_SPACE}+'), '')"
    return F.expr(_let(f"coalesce(`{text_col}`, '')", "t", _let(words, "w", _let("size(w)", "n", _let(lines, "l", counts)))))


@dataclass
class RuleWeights:
    """``good``: the share of good texts; ``accuracy``: how often each rule is right when it votes."""

    good: float
    accuracy: dict[str, float]

    def probability(self, votes: str = "votes") -> Column:
        """The probability that a text is good, given its votes (true: good, false: bad, null: abstains)."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for rule, right in self.accuracy.items():
            said, weight = F.col(f"{votes}.{rule}"), math.log(right / (1 - right))
            odds += F.when(said, weight).when(~said, -weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def vote(rules: dict[str, tuple[str, str]] = RULES, least_words: int = LEAST_WORDS) -> Column:
    """A struct with each rule's vote on rows that hold the measures."""
    return F.struct(*(F.expr(f"case when n_words < {least_words} then null when {bad} then false when {good} then true end").alias(name)
                      for name, (bad, good) in rules.items()))


def weigh(votes: DataFrame, rounds: int = 50, close: float = 1e-4, least_right: float = 0.6) -> RuleWeights:
    """Estimate the rules' accuracies from a struct column ``votes``.

    Texts with equal votes are counted first, so a round reads at most
    3 ** (number of rules) rows, whatever the number of texts. At first three
    texts in four count as good, and rules as right nine times in ten, which
    stays true of rules that never vote. No rule counts as less right than
    ``least_right``, so that good and bad can't change places. Rounds end when
    nothing changes by more than ``close``.
    """
    checkpoint_root(votes.sparkSession)
    rules = votes.schema["votes"].dataType.names
    counted = votes.groupBy("votes").agg(F.count("*").alias("texts")).coalesce(1).checkpoint()
    weights = RuleWeights(0.75, dict.fromkeys(rules, 0.9))
    for _ in range(rounds):
        good = weights.probability()
        sums = [F.sum(F.col("texts") * good).alias("good"), F.sum("texts").alias("texts")]
        for r in rules:
            said = F.col(f"votes.{r}")
            sums += [F.sum(F.col("texts") * F.when(said, good).when(~said, 1 - good)).alias(f"{r}_right"),
                     F.sum(F.when(said.isNotNull(), F.col("texts"))).alias(f"{r}_votes")]
        got = {k: float(v or 0) for k, v in counted.agg(*sums).first().asDict().items()}
        before, weights = weights, RuleWeights(
            (got["good"] + 7.5) / (got["texts"] + 10),
            {r: max(least_right, (got[f"{r}_right"] + 9) / (got[f"{r}_votes"] + 10)) for r in rules})
        if max(abs(weights.good - before.good), *(abs(weights.accuracy[r] - before.accuracy[r]) for r in rules)) <= close:
            break
    return weights


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_repeated: int = 20) -> DataFrame:
    """One row for each row of ``docs``: its id, its measures, ``votes``, ``base_failed``, ``quality`` and ``kept``.

    Texts of fewer than ten words, and those with more than ``most_repeated``
    percent of their words in repeated runs, fail without a vote. Others are
    kept if they are more likely good than bad. A null text counts as empty.
    """
    checkpoint_root(docs.sparkSession)
    measured = docs.select(F.col(id_col), measure(text_col).alias("_m")).select(id_col, "_m.*").checkpoint()
    voted = measured.withColumn("votes", vote())
    weights = weigh(voted)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (voted.withColumn("base_failed", failed).withColumn("quality", weights.probability())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))
