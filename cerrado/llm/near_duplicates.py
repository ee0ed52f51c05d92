"""Groups of nearly equal documents, by SetSketch registers and a check on full shingle sets.

Each document is the set of its word shingles. A sketch holds, for each of many
hash functions, the smallest hash of the set on an exponential scale; sketches
of parts of a text merge by taking the larger register. Equal registers are
about as frequent as the sets are similar, so documents that agree in a whole
band of registers are candidates. Their similarity is first estimated from all
registers by maximum likelihood, given both set sizes; what may reach the
threshold is compared on full sets.

Documents with equal sets form one class before anything is compared, so copies
cost little. Candidates are compared in blocks, and a block returns no more
links than it has members, however many pairs are similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cerrado.llm.components import connected_components
from cerrado.llm.copies_join import join_values
from cerrado.llm.stored import stored
from cerrado.llm.wordhash import Words, mix, slices, split

BANDS, ROWS = 25, 6
BLOCK = 512            # classes of an area that are compared with as many others at once
SCALE = 1.001          # neighbouring register values stand for hashes that differ by this factor
_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, sorted, and where each document's begin.

    A document with fewer than ``n`` words has its whole sequence as the only shingle.
    """
    counts = np.diff(words.first)
    doc = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(doc)) - words.first[:-1][doc]
    grams = words.grams(n)
    for k in range(1, n):
        short = (counts[doc] == k) & (place == 0)
        grams[short] = words.grams(k, seed=k)[short]
    kept = (place <= counts[doc] - n) | (place == 0)
    grams, doc = grams[kept], doc[kept]
    order = np.lexsort((grams, doc))
    grams, doc = grams[order], doc[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
    grams, doc = grams[new], doc[new]
    return grams, np.searchsorted(doc, np.arange(len(counts) + 1))


def registers(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers of non-empty sets: truncated logarithms of minima, larger for smaller hashes."""
    out = np.zeros((len(first) - 1, len(_FACTORS)), np.uint16)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        for k, (factor, mask) in enumerate(zip(_FACTORS, _MASKS, strict=True)):
            least = np.minimum.reduceat((grams ^ mask) * factor, first[:-1][full]).astype(float)
            rate = -np.log1p(-np.minimum((least + 1) / 2.0**64, 1 - 1e-16))
            out[full, k] = np.clip(np.floor(1 - np.log(rate) / np.log(SCALE)) + 4000, 0, 65535)
    return out


def estimated_similarity(one: np.ndarray, other: np.ndarray, n_one: np.ndarray, n_other: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of each set on one side with each on the other.

    On so fine a scale the likelihood of the registers that are equal, larger
    and smaller peaks at the share of equal ones, or at the ratio of the set
    sizes where that is less, as no similarity can exceed it.
    """
    same = np.stack([(row == other).mean(1) for row in one])
    return np.minimum(same, np.minimum(n_one[:, None], n_other) / np.maximum(n_one[:, None], n_other))


def shared_shingles(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each set on one side with each on the other."""
    left, right = np.concatenate(one), np.concatenate(other)
    common = np.intersect1d(left, right)
    rows = [np.repeat(np.arange(len(sets)), [len(x) for x in sets]) for sets in (one, other)]
    total = np.zeros((len(one), len(other)), np.float32)
    for at in range(0, len(common), 4096):
        part = common[at:at + 4096]
        marks = []
        for grams, row, sets in zip((left, right), rows, (one, other), strict=True):
            place = np.searchsorted(part, grams)
            held = (place < len(part)) & (part[np.minimum(place, len(part) - 1)] == grams)
            mark = np.zeros((len(sets), len(part)), np.float32)
            mark[row[held], place[held]] = 1
            marks.append(mark)
        total += marks[0] @ marks[1].T
    return total.astype(np.int64)


def _joined(linked: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links as few as needed: each node with the smallest one that links between the two sides lead to."""
    none = np.iinfo(np.int64).max
    low, high = one.copy(), other.copy()
    while True:
        before = low.sum(dtype=np.uint64), high.sum(dtype=np.uint64)
        low = np.minimum(low, np.where(linked, high[None], none).min(1))
        high = np.minimum(high, np.where(linked, low[:, None], none).min(0))
        if before == (low.sum(dtype=np.uint64), high.sum(dtype=np.uint64)):
            return np.concatenate([one, other]), np.concatenate([low, high])


def _sketched(docs: DataFrame, n: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, first = shingle_sets(split(part["text"], lower=True), n)
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                marks = np.zeros((2, len(sizes)), np.uint64)
                if len(full):
                    for k in (0, 1):
                        marks[k, full] = np.add.reduceat(mix(grams + np.uint64(k + 1)), first[:-1][full])
                kept = registers(grams, first)
                bands = np.zeros((len(sizes), BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mix(bands + kept[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
                yield pa.record_batch(
                    [part["doc_id"], part["text_key"], pa.array(sizes), *[pa.array(m.view(np.int64)) for m in marks],
                     pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())), pa.array([r.tobytes() for r in kept], pa.binary())],
                    ["doc_id", "text_key", "n_shingles", "mark_a", "mark_b", "bands", "registers"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sketch, "doc_id bigint, text_key bigint, n_shingles bigint, mark_a bigint, mark_b bigint, bands array<bigint>, registers binary")


def _links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` among the nodes of each area (``area, node, registers, grams``) that join what similar sets join.

    An area is cut into blocks of bounded size, and one task compares two
    blocks, so large areas spread over many tasks.
    """
    sizes = nodes.groupBy(F.col("area").alias("of_area")).agg(F.count("*").alias("copies"))
    blocks = stored(sizes.withColumn("n_blocks", F.ceil(F.col("copies") / BLOCK)), "blocks")
    placed = join_values(nodes, blocks, "area").withColumn("own", F.pmod(F.xxhash64("node"), "n_blocks"))
    placed = placed.withColumn("with_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1)))
    least = percent / 100 - 6 * np.sqrt(percent / 100 * (1 - percent / 100) / (BANDS * ROWS))

    def compare(table: pa.Table) -> pa.Table:
        first = table["own"].to_numpy() == pc.min(table["lower"]).as_py()
        second = table["own"].to_numpy() == pc.max(table["upper"]).as_py()
        names = table["node"].to_numpy()
        kept = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(len(names), -1)
        sets = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        one, other = np.flatnonzero(first), np.flatnonzero(second)
        if not len(one) or not len(other):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        likely = (estimated_similarity(kept[one], kept[other], sizes[one], sizes[other]) >= least) & (names[one][:, None] != names[other])
        one, other = one[likely.any(1)], other[likely.any(0)]
        if not len(one):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        shared = shared_shingles([sets[i] for i in one], [sets[i] for i in other])
        linked = 100 * shared >= percent * (sizes[one][:, None] + sizes[other] - shared)
        a, b = _joined(linked, names[one], names[other])
        return pa.table({"a": a[a != b], "b": b[a != b]})

    pairs = placed.withColumns({"lower": F.least("own", "with_block"), "upper": F.greatest("own", "with_block")})
    return pairs.select("area", "lower", "upper", "own", "node", "registers", "grams").groupBy("area", "lower", "upper").applyInArrow(
        compare, "a bigint, b bigint")


def _full_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """The shingle sets of the classes in ``wanted`` (``node, doc_id, text_key``)."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, first = shingle_sets(split(part["text"], lower=True), n)
                yield pa.record_batch([part["node"], pa.array([grams[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())],
                                      ["node", "grams"])

    texts = docs.select(F.col("doc_id").alias("of_doc"), F.xxhash64("text").alias("of_text"), "text")
    same = F.col("of_doc").eqNullSafe(F.col("doc_id")) & (F.col("of_text") == F.col("text_key"))
    rows = texts.join(wanted, same).select("node", "text")
    return rows.mapInArrow(collect, "node bigint, grams binary").dropDuplicates(["node"])


def _grouped(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The groups, with ``text_key`` of each row and ``first_text``, that of the group's first row (null without words)."""
    sketches = stored(_sketched(docs, shingle), "sketches")
    same = ["mark_a", "mark_b", "n_shingles"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(
        F.min_by(F.struct("doc_id", "text_key", "bands", "registers"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("one"))
    classes = stored(classes.select(*same, "one.*", F.xxhash64(*same).alias("node")), "classes")

    members = classes.select("node", F.explode("bands").alias("band"))
    leads = members.groupBy("band").agg(F.min("node").alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n")
    together = members.join(leads, "band").select(F.col("node").alias("a"), F.col("lead").alias("b")).where("a <> b").distinct()
    # An area holds all classes that shared bands lead to, and so every pair that can be similar.
    areas = stored(connected_components(together).withColumnRenamed("component", "area"), "areas")
    sets = _full_sets(docs, classes.join(areas, "node").select("node", "doc_id", "text_key"), shingle)
    nodes = stored(areas.join(classes.select("node", "registers"), "node").join(sets, "node"), "sets")
    groups = connected_components(stored(_links(nodes, percent), "links"))

    named = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = named.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col("text_key"))).alias("first"))
    named = named.join(first, "component").select(
        *[F.col(c).alias(f"of_{c}") for c in same], F.col("first.doc_id").alias("component_id"), F.col("first.text_key").alias("first_text"))
    match = (F.col("mark_a") == F.col("of_mark_a")) & (F.col("mark_b") == F.col("of_mark_b")) & (F.col("n_shingles") == F.col("of_n_shingles"))
    return sketches.select("doc_id", "text_key", *same).join(named, match, "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "first_text")


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets with at least ``percent`` % of their union in common.

    Takes ``doc_id, text``; other columns are ignored. Words are runs of
    characters other than white space, with A-Z in lower case. Returns one row
    per input row: ``doc_id, n_shingles, component_id``, the smallest
    ``doc_id`` that links lead to. Texts that are null or have no words are
    linked with nothing; repeated rows are alike in their result. A null
    ``doc_id`` takes part and gets the group's smallest id, if there is one.
    """
    return _grouped(docs, shingle, percent).select("doc_id", "n_shingles", "component_id")


def _row_names(text_key: Column) -> tuple[Column, Column]:
    doc_id = F.col("doc_id").cast("bigint")
    return F.xxhash64(doc_id, text_key), F.hash(text_key, doc_id)


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with all columns.

    Repeated rows of it are dropped too. Rows with the same ``doc_id``, or
    none, but different texts are documents of their own.
    """
    groups = _grouped(docs, shingle, percent)
    gone = groups.where("first_text IS NOT NULL AND NOT (doc_id <=> component_id AND text_key = first_text)")
    # Two hashes name a row, 96 bits in all; one shuffle by them serves both steps.
    names = ["row_name", "row_check"]
    while set(names) & set(docs.columns):
        names = [f"{n}_" for n in names]
    gone = gone.select(*[hashed.alias(n) for n, hashed in zip(names, _row_names(F.col("text_key")), strict=True)]).distinct()
    rows = docs.withColumns(dict(zip(names, _row_names(F.xxhash64("text")), strict=True)))
    return rows.join(gone, names, "left_anti").dropDuplicates(names).drop(*names)
