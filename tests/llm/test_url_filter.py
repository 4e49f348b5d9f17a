import random

from pyspark.sql import functions as F

from foodlens.llm import url_filter
from tests.llm.rows import frame

PAGES = "page_id long, url string, suffix string"


def slow_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = rest[:min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
    path = rest[len(host):]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in url_filter.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return host, path, max((r.name for r in fits), key=len, default=None)


def test_rules(spark):
    urls = ["http://WWW.Example.com/en/x", "https://example.com/en", "http://a.example.com/en/1?q=/", "http://notexample.com/en/", "http://x.net/es/?a", "x.net/es/",
            "http://com", "http://com/", "http://x.com?y=/", "ftp://É.NET/fr/#", "http://u://v.com/", None, "", "://", "http://a.com/\n/x", "http://x.org/de/"]
    rows = [(k, u, "s") for k, u in enumerate(urls)]
    got = {r["page_id"]: r for r in url_filter.judge(frame(spark, rows, PAGES)).collect()}
    assert len(got) == len(rows)
    for k, url, _ in rows:
        assert (got[k]["host"], got[k]["path"], got[k]["rule"]) == slow_rule(url), url
        verdicts = {r.name: r.verdict for r in url_filter.RULES}
        assert got[k]["verdict"] == verdicts.get(got[k]["rule"], got[k]["verdict"]) and got[k]["verdict"] in ("allow", "block")


def test_held_out_verdicts(spark):
    """Invented addresses: the blocked ones are long, full of digits and parameters; a third of them has no rule."""
    rng = random.Random(3)
    rules = (url_filter.Rule("allow", "good.test"), url_filter.Rule("block", "bad.test"))
    rows = []
    for k in range(600):
        bad = rng.random() < 0.5
        host = rng.choice(("open.test", "bad.test" if bad else "good.test", "bad.test" if bad else "good.test"))
        path = "".join(rng.choice("0123456789abcdef") for _ in range(rng.randrange(30, 50))) + "?a=1&b=2" if bad else rng.choice(("news", "about", "team/people"))
        rows.append((int(bad), f"http://{host}/{path}", None))
    got = url_filter.judge(frame(spark, rows, PAGES), rules).filter("rule is null")
    assert got.count() > 100
    assert got.agg(F.avg(((F.col("verdict") == "block") == (F.col("page_id") == 1)).cast("int"))).first()[0] > 0.95


def test_rare_verdict_is_learned_from_a_sample(spark):
    """Invented addresses: two blocked ones among 3000, much longer than the others."""
    rules = (url_filter.Rule("allow", "good.test"), url_filter.Rule("block", "evil.test"))
    urls = [f"http://good.test/{k}" for k in range(1000, 4000)] + [f"http://evil.test/{k}/" + "x" * 60 for k in (1, 2)]
    urls += ["http://open.test/1234", "http://open.test/3/" + "x" * 60]
    got = url_filter.judge(frame(spark, [(k, u, None) for k, u in enumerate(urls)], PAGES), rules, sample=100).filter("rule is null")
    assert [r["verdict"] for r in got.orderBy("page_id").collect()] == ["allow", "block"]


def test_no_rule_fits_and_empty_table(spark):
    assert [r["verdict"] for r in url_filter.judge(frame(spark, [(1, "http://a.org/", "")], PAGES)).collect()] == ["allow"]
    assert url_filter.judge(frame(spark, [], PAGES)).collect() == []
