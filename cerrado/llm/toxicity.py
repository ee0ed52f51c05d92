"""Toxicity of texts, learned from labels, scored after disguised words are restored.

Evidence comes from words and their first letters: how much more often a
feature stands in documents labelled toxic than in others. A logistic curve
over a document's evidence gives its score. Only text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cerrado.llm.decontamination import normal_words
from cerrado.llm.deobfuscation import CharacterModel, character_model, restored_texts
from cerrado.llm.stored import stored
from cerrado.llm.wordhash import Words, mix, slices, word_starts

PREFIXES = (4, 5, 6, 7)
SAMPLE = 50_000
_HINT = 22


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word's features, one row per word, and the document of each word."""
    whole = mix(words.hashes + np.uint64(1))
    columns = [mix(word_starts(words, n) + np.uint64(n)) for n in PREFIXES]
    return np.stack([whole, *columns], 1), np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


@dataclass
class ToxicityModel:
    """Weights of features, and the curve from evidence to score."""

    characters: CharacterModel
    keys: np.ndarray
    weights: np.ndarray
    curve: np.ndarray

    def __post_init__(self) -> None:
        self.hint = np.zeros(1 << _HINT, bool)
        self.hint[(self.keys >> np.uint64(64 - _HINT)).astype(np.int64)] = True

    def evidence(self, words: Words) -> np.ndarray:
        """For each document: its strongest word, the sum over different telling words, and its length."""
        n_docs = len(words.first) - 1
        found, doc = features(words)
        weight = np.zeros(len(found))
        for column in found.T:
            hit = np.flatnonzero(self.hint[(column >> np.uint64(64 - _HINT)).astype(np.int64)])
            at = np.minimum(np.searchsorted(self.keys, column[hit]), max(0, len(self.keys) - 1))
            same = self.keys[at] == column[hit] if len(self.keys) else np.zeros(0, bool)
            weight[hit[same]] = np.maximum(weight[hit[same]], self.weights[at[same]])
        hit = np.flatnonzero(weight)
        _, first = np.unique(np.stack([doc[hit].astype(np.uint64), words.hashes[hit]], 1), axis=0, return_index=True)
        hit = hit[first]
        most, total = np.zeros(n_docs), np.zeros(n_docs)
        np.maximum.at(most, doc[hit], weight[hit])
        np.add.at(total, doc[hit], weight[hit])
        return np.stack([most, np.sqrt(total), np.log1p(np.diff(words.first)), np.ones(n_docs)], 1)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(evidence @ self.curve, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _restored(rows: DataFrame, characters: CharacterModel) -> DataFrame:
    """The rows with the disguised words of their ``text`` restored."""
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                at = part.schema.get_field_index("text")
                yield part.set_column(at, "text", restored_texts(part["text"], characters, known).cast(pa.string()))

    return rows.mapInArrow(restore, rows.schema)


def _telling(labelled: DataFrame, half: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Features that stand mostly in toxic documents, with their log odds; disguised words are restored already."""
    rows = labelled if half is None else labelled.where(F.col("fold") == half)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, doc = features(normal_words(part["text"]))
                toxic = part["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
                keys, docs = found.ravel(), np.repeat(doc, found.shape[1])
                order = np.lexsort((docs, keys))
                keys, docs = keys[order], docs[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
                keys, marks = keys[new], toxic[docs[new]]
                first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
                n = np.diff(np.r_[first, len(keys)])
                bad = np.add.reduceat(marks, first) if len(first) else first
                yield pa.record_batch([pa.array(keys[first].view(np.int64)), pa.array(bad), pa.array(n - bad)], ["key", "toxic", "clean"])

    counts = rows.select("text", "toxic").mapInArrow(count, "key bigint, toxic bigint, clean bigint").groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    n = rows.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    base = np.log(((n.toxic or 0) + 1) / ((n.clean or 0) + 1))
    odds = F.log((F.col("toxic") + 0.1) / (F.col("clean") + 0.5)) - F.lit(float(base))
    # Features are those of a bounded sample of documents, so their number is bounded too.
    kept = counts.where(F.col("toxic") >= 3).select("key", odds.alias("weight")).where("weight > 2").toPandas()
    keys = kept["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], kept["weight"].to_numpy(float)[order]


def fit(docs: DataFrame, labels: DataFrame, use: Column | None = None, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from documents whose label ``toxic`` is 0 or 1 and for which ``use`` holds (a condition on ``doc_id``).

    At most about ``sample`` labelled rows are used, chosen by a hash of
    ``doc_id``; the character model counts all documents. Weights of one half
    of the sample set the evidence of the other half when the curve is fitted,
    so chance words of single documents do not count as proof. Without labels of both kinds every score is 0.
    """
    characters = character_model(docs)
    marked = labels.where(F.col("toxic").isin(0, 1)).where(use if use is not None else F.lit(True)).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample / max(1, marked.count()))
    picked = marked.where(F.abs(F.xxhash64(F.lit("sample"), "doc_id") % 1_000_000) < int(share * 1_000_000))
    # The sample bounds the labels, so they go to the texts; these are restored once for all that follows.
    labelled = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        "text", "toxic", F.abs(F.xxhash64("text") % 2).cast("int").alias("fold"))
    labelled = stored(_restored(labelled, characters), "labelled")
    points, marks = [], []
    for half in (0, 1):
        part = ToxicityModel(characters, *_telling(labelled, half), np.zeros(4))
        seen = labelled.where(F.col("fold") != half).select("text", "toxic").mapInArrow(
            _evidence(part), "toxic int, evidence array<double>").toPandas()
        points += list(seen["evidence"])
        marks += list(seen["toxic"])
    marks = np.array(marks, float)
    curve = _logistic(np.stack(points), marks) if 0 < marks.sum() < len(marks) else np.array([0, 0, 0, -30.0])
    return ToxicityModel(characters, *_telling(labelled, None), curve)


def _read(model: ToxicityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows in parts, each with the evidence of its texts."""
    known: dict[str, str] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            yield part, model.evidence(normal_words(restored_texts(part["text"], model.characters, known)))


def _evidence(model: ToxicityModel):
    """The evidence of labelled texts whose words are restored."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                seen = model.evidence(normal_words(part["text"]))
                yield pa.record_batch([part["toxic"], pa.array(list(seen), pa.list_(pa.float64()))], ["toxic", "evidence"])

    return read


def _scorer(model: ToxicityModel, keep: list[str]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, seen in _read(model, batches):
            yield pa.record_batch([*[part[c] for c in keep], pa.array(model.score(seen))], [*keep, "score"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row, from its whole text; empty and null texts score by their lack of evidence."""
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(_scorer(model, ["doc_id"]), f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, seen in _read(model, batches):
            yield part.filter(pa.array(model.score(seen) < threshold))

    return docs.mapInArrow(keep, docs.schema)
