"""Personal data in texts: e-mail and network addresses, payment cards and phone numbers.

Fixed formats with their checks (digit counts, the Luhn sum, parts up to 255)
always count. Looser patterns propose further spans, which may overlap. Those
that fail the check of their kind are not personal data; boosted trees decide on
the others from their format and context. The trees learn from the fixed
formats, without the marks by which these are recognised, and from the spans
that fail. A span is added where its probability passes a threshold that gives
the wanted precision on all spans of both sorts, each judged by trees that did
not learn from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cerrado.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers keep long runs linear; a match can only begin where a run begins or the last match ended.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without these has no match, and is not searched.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
LOOSE = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+\s?(?:@|\(at\)|\[at\])\s?[\w-]{1,63}+(?:\s?(?:\.|\(dot\)|\[dot\])\s?[\w-]{1,63}+)*+",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:[.,]\s?[0-9]{1,3}+){3}+",
    "card": r"(?<![0-9])[0-9]{4}+(?:[\x20./-]?[0-9]{2,7}+){2,3}+",
    "phone": r"(?<![0-9])[(0-9][0-9)]{1,5}+(?:[\x20()./-]{1,3}+[0-9]{2,5}+){1,5}+",
}
PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
FEATURES = ("n_chars", "n_digits", "n_groups", "n_letters", "longest_group", "n_brackets", "before", "after", "word_before", "line_start")


def _places(text: Column, pattern: str, needed: str, kind: str) -> Column:
    """All matches of a pattern from left to right: kind, start and end in code points, and the matched text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    step = F.aggregate(
        F.zip_with(found, gaps, lambda m, g: F.struct(m.alias("match"), F.length(g).alias("gap"))),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>").alias("spans")),
        lambda done, x: F.when(x["match"].isNull(), done).otherwise(F.struct(
            (done["at"] + x["gap"] + F.length(x["match"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                F.lit(kind).alias("kind"), (done["at"] + x["gap"]).alias("start"),
                (done["at"] + x["gap"] + F.length(x["match"])).alias("end"), x["match"].alias("match")))).alias("spans"))),
        lambda done: done["spans"])
    return F.when(text.rlike(needed), step).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>"))


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"\A{PART}(?:\.{PART}){{3}}\z")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _possible(span: Column) -> Column:
    """Whether a looser span passes the check of its kind, read without the spaces and words that replace signs."""
    match = span["match"]
    tight = F.regexp_replace(match, r"\s", "")
    address = F.regexp_replace(F.regexp_replace(tight, r"[(\[]at[)\]]", "@"), r"[(\[]dot[)\]]", ".")
    date = match.rlike(r"(?<![0-9])(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])")
    years = match.rlike(r"\A(?:[^0-9]*(?:19|20)[0-9]{2}(?![0-9]))+[^0-9]*\z")
    return (F.when(span["kind"] == "email", address.rlike(r"\A[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.\p{L}{2,}\z"))
            .when(span["kind"] == "ip", _valid("ip", tight)).when(span["kind"] == "card", _valid("card", match))
            .otherwise(_valid("phone", match) & ~date & ~years))


def _fixed(text: Column, kind: str) -> Column:
    return F.filter(_places(text, FORMATS[kind], NEEDED[kind], kind), lambda s: _valid(kind, s["match"]))


def count_kind(spans: str, kind: str) -> Column:
    """How many spans of an array are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def _described(text: Column, span: Column) -> Column:
    """Format and context of a span. Marks that the fixed formats test, such as a leading plus with its country code or the Luhn sum, are left out."""
    match = F.regexp_replace(span["match"], r"\A\+(?:[0-9]{1,3}[\x20.-]+)?", "")
    before = F.substr(text, F.greatest(span["start"] - 20, F.lit(0)) + 1, F.least(span["start"], F.lit(20)))
    before = F.regexp_replace(before, r"\+\z", "")
    after = F.substr(text, span["end"] + 1, F.lit(1))

    def sort(c: Column) -> Column:
        return F.when(c == "", 0).when(c.rlike(r"\s"), 1).when(c.rlike("[0-9]"), 2).when(c.rlike(r"\p{L}"), 3).otherwise(4)

    groups = F.regexp_extract_all(match, F.lit("[0-9]+"), F.lit(0))
    return F.struct(
        span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), _possible(span).alias("possible"),
        F.length(match).alias("n_chars"), F.length(F.regexp_replace(match, "[^0-9]", "")).alias("n_digits"),
        F.size(groups).alias("n_groups"), F.length(F.regexp_replace(match, r"\P{L}", "")).alias("n_letters"),
        F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)).alias("longest_group"),
        F.length(F.regexp_replace(match, r"[^()\[\]]", "")).alias("n_brackets"),
        sort(F.right(before, F.lit(1))).alias("before"), sort(after).alias("after"),
        F.length(F.regexp_extract(before, r"(\p{L}*)[^\p{L}]*\z", 1)).alias("word_before"),
        (F.when(before.rlike(r"(?:\A|\n)\s*\z"), 1).otherwise(0)).alias("line_start"))


def _candidates(docs: DataFrame) -> DataFrame:
    """For each document its spans of fixed format and the looser ones, with what describes them; no text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    fixed = F.concat(*[_fixed(text, k) for k in KINDS])
    loose_needed = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9][.,]\s?[0-9]", "card": "[0-9]{4}", "phone": r"[0-9]{2}[\x20()./-]{1,3}[0-9]{2}"}
    loose = F.concat(*[_places(text, LOOSE[k], loose_needed[k], k) for k in KINDS])
    rows = docs.select("doc_id", text.alias("text"), fixed.alias("fixed"), loose.alias("loose"))
    new = F.filter("loose", lambda s: ~F.exists("fixed", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return rows.select(
        "doc_id", F.monotonically_increasing_id().alias("row_no"),
        F.transform("fixed", lambda s: _described(F.col("text"), s)).alias("fixed"),
        F.transform(new, lambda s: _described(F.col("text"), s)).alias("loose"))


def _vectors(spans: DataFrame) -> DataFrame:
    kinds = [(F.col("kind") == k).cast("double").alias(f"is_{k}") for k in KINDS]
    return VectorAssembler(inputCols=[*FEATURES, *[f"is_{k}" for k in KINDS]], outputCol="features").transform(
        spans.select("*", *kinds))


def _fit(found: DataFrame, precision: float) -> tuple[GBTClassificationModel | None, float]:
    """Trees that learn from every span, and the threshold.

    Spans with the same description are one row that weighs as much as they do
    together. For the threshold, each span is judged by trees that learn from
    the other half of the spans. Looser spans that pass their check may be
    real, so they are no examples of either sort.
    """
    spans = found.select("doc_id", F.explode("fixed").alias("s"), F.lit(1.0).alias("label")).unionByName(
        found.select("doc_id", F.explode("loose").alias("s"), F.lit(0.0).alias("label")).where("NOT s.possible")).select("doc_id", "s.*", "label")
    half = F.pmod(F.xxhash64("doc_id", "start", "kind"), F.lit(2))
    rows = stored(spans.withColumn("half", half).groupBy("half", "label", "kind", *FEATURES).agg(
        F.count("*").cast("double").alias("weight")), "spans")
    if rows.select("half", "label").distinct().count() < 4:
        return None, 1.0

    def learned(examples: DataFrame) -> GBTClassificationModel:
        trees = GBTClassifier(maxIter=8, maxDepth=4, maxBins=256, seed=1, featuresCol="features", labelCol="label", weightCol="weight")
        return trees.fit(_vectors(examples).select("features", "label", "weight"))

    judged = reduce(DataFrame.unionByName, [_probability(learned(rows.where(F.col("half") != h)), rows.where(F.col("half") == h)) for h in (0, 1)])
    # One row for each hundredth of probability: the lowest one from which on the spans are precise enough.
    levels = judged.groupBy(F.floor(F.col("probability") * 100).alias("level")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("n"))
    above = Window.orderBy(F.desc("level"))
    good = levels.withColumn("precision", F.sum("good").over(above) / F.sum("n").over(above)).where(F.col("precision") >= precision)
    level = good.agg(F.min("level").alias("level")).first().level
    return learned(rows), 1.0 if level is None else max(0.5, level / 100)


def _probability(model: GBTClassificationModel, spans: DataFrame) -> DataFrame:
    scored = model.transform(_vectors(spans))
    return scored.withColumn("probability", vector_to_array("probability")[1])


def _joined(spans: Column) -> Column:
    order = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), reduce(lambda rest, k: F.when(s["kind"] == k, KINDS.index(k)).otherwise(rest), KINDS, F.lit(9)).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(order), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """Spans of personal data in the whole text of each document.

    Takes ``doc_id, text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``fixed`` and ``added``, arrays of ``kind, start,
    end`` in code points with the end exclusive, and both joined in order as
    ``kind:start:end`` in ``fixed_text`` and ``all_text``. Null and empty texts
    have no spans. Where the corpus has no spans of fixed format, or no looser
    ones that fail their check, there is nothing to learn from and nothing is added.
    """
    found = stored(_candidates(docs), "spans-found")
    model, threshold = _fit(found, precision)
    short = "array<struct<kind:string,start:int,end:int>>"
    fixed = F.transform("fixed", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    rows = found.select("doc_id", "row_no", fixed.alias("fixed"))
    if model is None:
        rows = rows.withColumn("added", F.array().cast(short))
    else:
        loose = found.select("row_no", F.explode("loose").alias("s")).where("s.possible").select("row_no", "s.*")
        added = _probability(model, loose).where(F.col("probability") >= threshold).groupBy(F.col("row_no").alias("of_row")).agg(
            F.collect_list(F.struct("kind", "start", "end")).alias("added"))
        rows = rows.join(added, F.col("row_no") == F.col("of_row"), "left").withColumn(
            "added", F.coalesce("added", F.array().cast(short)))
    return rows.select("doc_id", "fixed", "added", _joined(F.col("fixed")).alias("fixed_text"),
                       _joined(F.concat("fixed", "added")).alias("all_text"))
