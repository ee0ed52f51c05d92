"""URL verdicts on made-up URLs, and mined rules against a count over all word combinations."""

from collections import Counter
from itertools import combinations

from cerrado.llm import url_rules

POLICY = (("allow", "org/"), ("block", "example.org/es/"), ("allow", "fine.example.org/es/ok"))


def _judged(spark, urls, policy=POLICY, **limits):
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return {r.page_id: r for r in url_rules.judge_urls(rows, policy, **limits).collect()}


def test_the_longest_policy_rule_decides(spark):
    cases = [
        ("http://a.Example.ORG/es/x?q=/y", "a.example.org", "/es/x", "example.org/es/", "block"),
        ("http://example.org/es", "example.org", "/es", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("x://fine.example.org/es/ok#a", "fine.example.org", "/es/ok", "fine.example.org/es/ok", "allow"),
        ("http://example.org?a/b", "example.org", "", None, "allow"),
        ("http://u://v.org/es/", "u:", "//v.org/es/", None, "allow"),
        ("http://\nÀB.org/É é", "\nÀb.org", "/É é", "org/", "allow"),
        ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"), ("://", "", "", None, "allow"),
    ]
    found = _judged(spark, [c[0] for c in cases])
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(found.items())] == [c[1:] for c in cases]
    assert _judged(spark, []) == {}


def test_blocked_words_are_found_on_other_sites(spark):
    known = [f"http://h{i}.example.org/{'es' if i % 3 == 0 else 'en'}/{i}" for i in range(90)]
    new = ["http://shop.example.net/es/5", "http://shop.example.net/en/5", "http://es.example.net/en/5", "http://shop.example.net/es/" + "long-" * 40]
    found = _judged(spark, [*known, *new, known[0], new[0]])
    assert [found[i].verdict for i in range(90, 96)] == ["block", "allow", "allow", "block", "block", "block"]
    assert found[90].learned == ["path:es"] and found[94].learned is None


def test_rules_are_the_shortest_telling_combinations(spark):
    def blocked(words):
        return {"a", "b"} <= set(words) or "x" in words

    urls = [c for n in (1, 2, 3, 4) for c in combinations("abcdefx", n)]
    labelled = spark.createDataFrame([("", "/" + "/".join(u), blocked(u)) for u in urls] * 2, "host string, path string, blocked boolean")
    found = {tuple(w[-1] for w in r.rule_words): (round(r.confidence, 6), round(r.support * len(urls)))
             for r in url_rules.mine_rules(labelled, min_support=0.01, min_urls=5).collect()}
    counts = Counter(s for u in urls for n in (1, 2, 3, 4) for s in combinations(u, n))
    bad = Counter(s for u in urls if blocked(u) for n in (1, 2, 3, 4) for s in combinations(u, n))
    telling = {s: (round(bad[s] / counts[s], 6), bad[s]) for s in counts if bad[s] >= 5 and bad[s] >= 0.9 * counts[s]}
    assert found == {s: v for s, v in telling.items() if not any(set(t) < set(s) for t in telling)}
