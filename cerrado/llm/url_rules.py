"""Which pages of a crawl to take, judged by their URLs.

A policy of allow and block rules decides for the sites it names. For all other
URLs, association rules learned from labelled ones decide: combinations of words
of host and path that stand almost only in blocked URLs. By default the labels
are the policy's own verdicts, so what it blocks on some sites is blocked
wherever URLs look the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cerrado.llm.copies_join import join_values
from cerrado.llm.stored import stored

BLOCKED = "=blocked"       # the item that marks blocked URLs; no word of a URL begins with "="
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its first slash, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def url_words(host: Column, path: Column) -> Column:
    """The different words of a URL, sorted, each marked by where it stands; numbers are left out."""
    def marked(text: Column, mark: str) -> Column:
        words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: ~w.rlike(r"^\p{N}*$"))
        return F.transform(words, lambda w: F.concat(F.lit(mark), w))

    return F.array_sort(F.array_distinct(F.concat(marked(host, "host:"), marked(path, "path:"))))


def policy_rule(host: Column, path: Column, policy: Sequence[tuple[str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null.

    A rule such as ``example.org/en/`` fits its host and all subdomains if the
    path begins with the rule's.
    """
    def choose(rest: Column, rule: tuple[str, str]) -> Column:
        verdict, text = rule
        site, slash, begin = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + begin)
        return F.when(fits, F.struct(F.lit(text).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(rest)

    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    return reduce(choose, sorted(policy, key=lambda rule: len(rule[1])), none)


def _rules_inside(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Every set of words (``words``) with each rule (``rule_words, confidence``) all of whose words it holds.

    The inverted index lists a rule under one of its words, ``key_word``, the
    rarest, so common words lead to few rules.
    """
    seen = sets.select("words", F.explode("words").alias("word"))
    return seen.join(rules, F.col("word") == F.col("key_word")).where(
        F.size(F.array_except("rule_words", "words")) == 0).select("words", "rule_words", "confidence")


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_urls: int = 20, min_confidence: float = 0.9,
               sample: int = 1_000_000, most_words: int = 16) -> DataFrame:
    """Combinations of words that mark blocked URLs: ``rule_words, key_word, confidence, support``.

    Takes ``host, path, blocked``; a URL counts once, however often it occurs.
    A rule holds for at least ``min_urls`` URLs and a share of ``min_support``
    of all, and at least ``min_confidence`` of the URLs with its words are
    blocked. Rules that say no more than a shorter one are dropped. Learning
    takes about ``sample`` URLs, chosen by a hash, with up to ``most_words``
    different words, as longer ones would have too many combinations.
    """
    urls = labelled.groupBy("host", "path").agg(F.max("blocked").alias("blocked")).select(
        "blocked", F.xxhash64("host", "path").alias("url_key"), url_words(F.col("host"), F.col("path")).alias("words"))
    urls = stored(urls.where(F.size("words").between(1, most_words)), "labelled-urls")
    n = urls.count()
    taken = urls.where(F.pmod("url_key", F.lit(1_000_000)) < int(min(1.0, sample / max(n, 1)) * 1_000_000))
    mark = F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))
    support = min(1.0, max(min_support, min_urls / max(1, min(n, sample))))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(taken.select(F.concat("words", mark).alias("items")))

    found = model.associationRules.where(F.col("consequent")[0] == BLOCKED).select(
        F.array_sort("antecedent").alias("rule_words"), "confidence", "support")
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("word"), F.col("freq").alias("urls"))
    rarest = found.select("rule_words", F.explode("rule_words").alias("word")).join(counts, "word").groupBy("rule_words").agg(
        F.min_by("word", F.struct("urls", "word")).alias("key_word"))
    rules = stored(found.join(rarest, "rule_words"), "rules")
    longer = _rules_inside(rules.select(F.col("rule_words").alias("words")), rules).where("words <> rule_words").select(
        F.col("words").alias("rule_words")).distinct()
    return stored(rules.join(longer, "rule_words", "left_anti"), "shortest-rules")


def judge_urls(pages: DataFrame, policy: Sequence[tuple[str, str]], labelled: DataFrame | None = None, **limits) -> DataFrame:
    """Allow or block every page by its URL.

    Takes ``page_id, url``; other columns are ignored. ``policy`` lists
    (verdict, rule), such as ``("block", "example.org/private/")``; where
    several rules fit, the longest decides. ``labelled`` (``host, path,
    blocked``) is what association rules are learned from, by default the pages
    that the policy decides; ``limits`` go to ``mine_rules``. Returns one row
    per page, repeated ones too: ``page_id, host, path, rule`` (that of the
    policy, or null), ``verdict`` and ``learned``, the words of the most
    confident association rule that decided, or null. A URL that is null or has
    no ``://`` has an empty host and path. What no rule fits is allowed.
    """
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = rows.withColumn("by_policy", policy_rule(F.col("host"), F.col("path"), policy))
    rows = stored(rows.select("page_id", "host", "path", "by_policy.*"), "parsed-urls")
    if labelled is None:
        labelled = rows.where("verdict IS NOT NULL").select("host", "path", (F.col("verdict") == "block").alias("blocked"))
    rules = mine_rules(labelled, **limits)

    decided = rows.where("verdict IS NOT NULL").withColumn("learned", F.lit(None).cast("array<string>"))
    open_rows = stored(rows.where("verdict IS NULL").drop("verdict").withColumn("words", url_words(F.col("host"), F.col("path"))), "undecided-urls")
    sets = open_rows.groupBy("words").agg(F.count("*").alias("copies"))
    # Each set of words is judged once, however many URLs share it.
    blocked = _rules_inside(sets, rules).groupBy("words").agg(
        F.max_by("rule_words", F.struct("confidence", "rule_words")).alias("learned"))
    judged = stored(sets.join(blocked, "words", "left").withColumnRenamed("words", "of_words"), "judged-words")
    verdict = F.when(F.col("learned").isNotNull(), "block").otherwise("allow")
    return decided.unionByName(join_values(open_rows, judged, "words").withColumn("verdict", verdict).drop("words"))
