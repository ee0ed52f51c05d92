"""Operators for training data against plain versions, on small made-up tables with odd rows."""

import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cerrado.llm import (decontamination, deobfuscation, exact_duplicates, mixing, near_duplicates, page_text, personal_data,
                         repeated_passages, sharding, token_counts, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    base = [f"w{i}" for i in range(60)]
    near = base.copy()
    near[30] = "other"
    return [" ".join(base), " ".join(base), " ".join(near), "Start " + " ".join(base[5:45]) + " end", None, "", " \t", "one", "one two",
            "a b c d e " * 12, "x" * 70_000, "Ñandú  ção\n  €", " ".join(f"z{i}" for i in range(30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" if i % 3 else None, "clash", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, size int").repartition(3).cache()


def test_shards_are_contiguous_and_even(docs):
    rows = sorted(sharding.assign_shards(docs, 4).collect(), key=lambda r: r.doc_id)
    assert [r.size for r in rows] == [len((t or "").encode()) + 1 for t in _texts()]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(s == list(range(len(s))) for s in slots.values())
    own = {(r.doc_id, r.shard) for r in sharding.shard_documents(docs, 4).collect()}
    assert own == {(r.doc_id, r.shard) for r in rows}
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    total = sum(r.size for r in rows)
    for source in (None, "s"):
        part = [r for r in rows if r.source == source]
        assert sum(r.taken for r in part) == round(part[0].target)
        assert all(r.taken <= 3 * r.size for r in part)
    assert abs(sum(r.taken for r in rows) - total) <= 1
    assert mixing.mixed_documents(docs).columns == docs.columns


@pytest.mark.parametrize("bucket_bytes", [16 << 20, 100])
def test_copies(docs, bucket_bytes):
    groups = defaultdict(list)
    for i, t in enumerate(_texts()):
        groups[t or ""].append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates.exact_duplicates(docs, bucket_bytes).collect()} == expected


def test_repeated_passages(docs):
    first, expected = {}, set()
    words = [WORD.findall(t or "") for t in _texts()]
    for d, w in enumerate(words):
        for i in range(len(w) - 19):
            first.setdefault(tuple(w[i:i + 20]), (d, i))
    for d, w in enumerate(words):
        gone = {k for i in range(len(w) - 19) if first[tuple(w[i:i + 20])] != (d, i) for k in range(i, i + 20)}
        expected.add((d, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = repeated_passages.drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_text")
    assert {tuple(r) for r in found.collect()} == expected


def test_near_duplicates(docs):
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, 3, 85).collect()}
    assert [groups[i][1] for i in range(9)] == [0, 0, 0, 3, 4, 5, 6, 7, 8]
    assert [groups[i][0] for i in (0, 4, 5, 6, 7, 8, 9)] == [58, 0, 0, 0, 1, 1, 5]
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_leaks_are_found_in_another_order(spark, docs):
    items = spark.createDataFrame([(1, "w40 W41, w42 w43 w44 w45. w3 w4 w5 w6 w7 w8"), (2, "nothing of this is there at all"), (3, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.n_tiles) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(0, 1, 2), (1, 1, 2), (2, 1, 2)}
    # The longest match wins its words; the other keeps what is free.
    assert decontamination.tiles([(0, 0), (1, 1), (10, 1)], 5) == [(0, 0, 6)]


def test_token_counts_across_blocks(spark):
    tokens, sizes = [], [3, 0, 7, 1, 12]
    for n in sizes:
        tokens += [5] * n + [9]
    raw = b"".join(t.to_bytes(2, "little") for t in [*tokens, 5, 5])
    blocks = spark.createDataFrame([(0, k, raw[i:i + 8]) for k, i in enumerate(range(0, len(raw), 8))] + [(1, 0, None)], "file_no long, block_no long, tokens binary")
    found = token_counts.count_tokens(blocks, 9).where("file_no = 0").orderBy("document_no").collect()
    assert [r.n_tokens for r in found] == [*sizes, 2]


def test_article_of_a_page():
    weights = {"word": 1.0, "link word": -1.0, "<p": 0.0, "</p": 0.0, "": -1.0}
    page = ("<html><body><nav><a>Menu</a></nav><h1>Title &amp; more</h1><p>First  <b>bold</b>\nwords here.<p>Second part of it."
            "<div class='comments'><p>A comment that is long enough to count</p></div><script>var x = '<p>no</p>'</script><footer>Imprint")
    assert page_text.article(page, weights) == "Title & more\nFirst bold words here.\nSecond part of it."
    assert page_text.article("", weights) == page_text.article("<p></p>", weights) == ""


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "é mail a.b@c.example.org, 10.0.0.256 10.0.0.25, card 4111 1111 1111 1111 or +1 (555) 010-9999, " + "7" * 5000
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: {(s.kind, text[s.start:s.end]) for s in r.fixed} for r in personal_data.find_personal_data(rows).collect()}
    assert found == {1: {("email", "a.b@c.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")}, 2: set(), 3: set()}


def test_disguised_words_and_toxicity(spark):
    # Made-up texts; "moron" marks the toxic ones.
    rows = [(i, f"the plain words of text {i} " + ("moron here" if i % 3 == 0 else "and more")) for i in range(90)]
    docs = spark.createDataFrame([*rows, (900, "you m0r0n"), (901, "m o r o n !"), (902, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert deobfuscation.restored_texts(pa.array(["a m0r0n", "plain"]), model.characters, {}).to_pylist() == ["a moron", "plain"]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 == 0) for i in range(90))
    assert min(scores[900], scores[901]) >= 0.3 > scores[902]
    assert toxicity.drop_toxic(docs.withColumn("x", F.lit(1)), model).columns == ["doc_id", "text", "x"]


def test_filters_keep_other_documents_of_an_id(spark):
    # Made-up rows: ids that are missing or given twice, and columns named like those the operators add.
    long = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"]
    rows = [(1, long[0]), (2, long[0] + " end"), (2, long[1]), (None, long[0]), (None, long[2]), (None, None), (3, ""), (3, "")]
    names = ["score", "of_source", "copy_no", "repeats", "text_key", "gone_id", "leaked_id", "place", "document", "component"]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    docs = docs.select("*", *[F.lit("clash").alias(n) for n in names])

    def kept(found):
        assert found.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)

    assert kept(near_duplicates.drop_near_duplicates(docs)) == sorted([(1, long[0]), (2, long[1]), (None, long[2]), (None, None), (3, "")], key=str)
    items = spark.createDataFrame([(1, long[0])], "item_id long, text string")
    assert kept(decontamination.drop_leaks(docs, items)) == sorted([(2, long[1]), (None, long[2]), (None, None), (3, ""), (3, "")], key=str)
    assert {t for _, t in kept(mixing.mixed_documents(docs)) if t} == {t for _, t in rows if t}
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len(kept(toxicity.drop_toxic(docs, model))) == len(rows)
    assert sharding.shard_documents(docs, 2).columns == [*docs.columns, "shard"]


@pytest.mark.parametrize("operator", [
    exact_duplicates.exact_duplicates, near_duplicates.near_duplicate_groups, near_duplicates.drop_near_duplicates,
    repeated_passages.drop_repeated_passages, mixing.mix_sources, mixing.mixed_documents, sharding.shard_documents,
    personal_data.find_personal_data])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0
