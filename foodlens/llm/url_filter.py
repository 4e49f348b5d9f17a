"""Allow or block web addresses by rules, and by a model where no rule fits.

The rules label part of the addresses. Gradient-boosted trees learn from a
bounded sample of those, on lexical features alone, and judge the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))
FEATURES = ("url_length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "dots", "hyphens", "suffix_share", "suffix_length")
SUFFIXES = 10_000


def with_parts(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for null and where ``://`` is missing."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    return (urls.withColumn("host", F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER))
            .withColumn("path", F.regexp_extract(url, parts, 2)))


def with_rule(urls: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``rule``, the longest that fits (null if none), and its ``verdict``."""
    longest = sorted(rules, key=lambda r: -len(r.name))
    pick = lambda value: F.coalesce(*(F.when(r.fits(), F.lit(value(r))) for r in longest), F.lit(None).cast("string"))
    return urls.withColumn("rule", pick(lambda r: r.name)).withColumn("verdict", pick(lambda r: r.verdict))


def with_features(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the lexical features. The suffix is the host's last label; its share is that among all rows.

    A share below ``1 / SUFFIXES`` counts as none. No more than ``SUFFIXES``
    suffixes can have a larger one, so these few are sent to the rows.
    """
    u = f"coalesce(`{url_col}`, '')"
    counted = f"transform(array_distinct(split({u}, '')), c -> length({u}) - length(replace({u}, c, '')))"
    count = lambda text, what: F.length(text) - F.length(F.replace(text, F.lit(what), F.lit("")))
    whole = F.expr(u)
    urls = urls.withColumn("suffix", F.substring_index("host", ".", -1))
    suffixes = urls.groupBy("suffix").count()
    total = suffixes.agg(F.sum("count").alias("total"))
    usual = suffixes.join(F.broadcast(total)).filter(F.col("count") * SUFFIXES >= F.col("total"))
    usual = usual.select("suffix", (F.col("count") / F.col("total")).alias("suffix_share"))
    return (urls.join(F.broadcast(usual), "suffix", "left").withColumn("suffix_share", F.coalesce("suffix_share", F.lit(0.0)))
            .withColumn("url_length", F.length(whole)).withColumn("host_length", F.length("host")).withColumn("depth", count(F.col("path"), "/"))
            .withColumn("digit_ratio", F.length(F.regexp_replace(whole, "[^0-9]", "")) / F.greatest(F.length(whole), F.lit(1)))
            .withColumn("entropy", F.expr(f"aggregate({counted}, 0D, (sum, n) -> if(n > 0, sum - n / length({u}) * log2(n / length({u})), sum))"))
            .withColumn("parameters", F.when(whole.contains("?"), count(F.substring_index(whole, "?", -1), "&") + 1).otherwise(0))
            .withColumn("dots", count(F.col("host"), ".")).withColumn("hyphens", count(whole, "-")).withColumn("suffix_length", F.length("suffix")))


def judge(urls: DataFrame, rules: tuple[Rule, ...] = RULES, sample: int = 20_000, url_col: str = "url", trees: int = 20, depth: int = 4) -> DataFrame:
    """All rows and columns of ``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score``.

    The trees learn from about ``sample`` addresses to which a rule applies,
    drawn by a hash of the address: half from each verdict, or all of one that
    has fewer and the rest from the other. They weigh as much as all those they
    stand for, so a rare verdict is learned in a table of any size.
    Where the rules give one verdict only, or none, every other address gets
    that one, or ``allow``. Existing columns of these names are replaced.
    """
    urls = urls.drop("host", "path", "rule", "verdict", "block_score", "suffix", *FEATURES)
    wanted = urls.columns
    ruled = with_rule(with_parts(urls, url_col), rules)
    different = F.least(F.count("*"), F.approx_count_distinct(F.coalesce(url_col, F.lit(""))))
    counts = {r["verdict"]: r["count"] for r in ruled.groupBy("verdict").agg(different.alias("count")).collect() if r["verdict"]}
    result = [*wanted, "host", "path", "rule"]
    if len(counts) < 2:
        only = next(iter(counts), "allow")
        return ruled.select(*result, F.coalesce("verdict", F.lit(only)).alias("verdict"), F.lit(float(only == "block")).alias("block_score"))
    features = with_features(ruled, url_col)
    shares = {v: min(1.0, max(sample / 2, sample - sum(counts.values()) + n) / n) for v, n in counts.items()}
    share = F.when(F.col("verdict") == "block", shares["block"]).otherwise(shares["allow"])
    drawn = F.pmod(F.xxhash64(url_col), F.lit(1_000_000)) < share * 1_000_000
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    learned = features.filter(F.col("rule").isNotNull() & drawn).groupBy(*FEATURES, "verdict").agg(F.sum(1 / share).alias("_weight"))
    learned = learned.withColumn("_label", (F.col("verdict") == "block").cast("double"))
    model = GBTClassifier(featuresCol="_features", labelCol="_label", weightCol="_weight", predictionCol="_predicted", maxIter=trees, maxDepth=depth,
                          seed=11).fit(vectors.transform(learned).select("_features", "_label", "_weight"))
    scored = model.transform(vectors.transform(features))
    block = vector_to_array("probability")[1]
    return scored.select(*result, F.coalesce("verdict", F.when(block > 0.5, "block").otherwise("allow")).alias("verdict"), block.alias("block_score"))
