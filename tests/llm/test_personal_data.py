"""Personal data written in looser ways."""

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from cerrado.llm import personal_data


def test_loose_spans_are_added(spark):
    # Made-up addresses and numbers.
    rows, real = [], {}
    for i in range(300):
        phone, mail = f"(555) 010-{1000 + i}", f"name{i} (at) host.org"
        text = (f"call +1 (555) 010-{2000 + i} or write to user{i}@host.org now; call {phone} or write to {mail} now; "
                f"from 2021-03-04 1015 on, pages 120-{130 + i}, version 10.0.0.{300 + i}, meet me @ home")
        rows.append((i, text))
        real[i] = {phone, mail}
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: {rows[r.doc_id][1][s.start:s.end] for s in r.added} for r in found} == real


def test_every_span_is_learned_from(spark, monkeypatch):
    # Made-up numbers: in each text a phone number and an address whose last part is too large.
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.format_string("call +1 555 010-%05d, version 10.0.0.%d", "id", F.col("id") % 700 + 300).alias("text"))
    fit, learned = GBTClassifier.fit, []

    def counted(trees, rows):
        learned.append(rows.agg(F.sum("weight") if "weight" in rows.columns else F.count("*")).first()[0])
        return fit(trees, rows)

    monkeypatch.setattr(GBTClassifier, "fit", counted)
    assert personal_data.find_personal_data(docs).where("size(fixed) = 1").count() == 25_000
    assert max(learned) == 50_000
