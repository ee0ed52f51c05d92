"""Exact copies of texts, found with an extendible-hash index.

A directory leads from the first bits of a text's hash to its bucket. It
doubles, by one more bit, as long as a bucket holds more bytes than a task
should. One task owns each bucket: it goes through the texts in order of their
hash, chains those whose hashes collide and compares their bytes. The entries
it makes, one for each different text, are written to the shared folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cerrado.llm.stored import stored

BUCKET_BYTES = 16 << 20
INDEX = "hash bigint, chain_no int, keep_id bigint, group_size bigint, text_sha256 string"


def _bucket(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("bigint")


def directory_bits(keys: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """How many bits of ``hash`` the directory needs so that no bucket of ``keys`` is overfull.

    ``keys`` holds ``hash, n_bytes``, one row for each hash. A bucket with a
    single hash cannot be split and counts as fitting.
    """
    bits = 0
    while True:
        held = keys.groupBy(_bucket(bits).alias("bucket")).agg(F.sum("n_bytes").alias("held"), F.count("*").alias("n"))
        most = held.where("n > 1").agg(F.max("held").alias("held")).first().held or 0
        if most <= bucket_bytes or bits >= 62:
            return bits
        # Hashes are even, so as many doublings as the fullest bucket needs can be made at once.
        bits += max(1, int(most / bucket_bytes).bit_length() - 1)


def build_index(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One entry for each different text of ``doc_id, text``, which has no null texts.

    ``chain_no`` tells apart texts with the same ``hash``, ``keep_id`` is the
    largest ``doc_id`` with the text, ``group_size`` the number of its rows.
    """
    rows = docs.select(F.xxhash64("text").alias("hash"), "text", "doc_id")
    keys = stored(rows.groupBy("hash").agg(F.max(F.octet_length("text")).cast("bigint").alias("n_bytes")), "keys")
    bits = directory_bits(keys, bucket_bytes)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Copies in a batch travel as one row, so a text with very many copies does not fill its bucket.
        every = pc.CountOptions(mode="all")
        for batch in batches:
            table = pa.table({"hash": batch["hash"], "text": batch["text"], "doc_id": batch["doc_id"].cast(pa.int64())})
            table = table.group_by(["hash", "text"]).aggregate([("doc_id", "max"), ("doc_id", "count", every)])
            yield from table.select(["hash", "text", "doc_id_max", "doc_id_count"]).rename_columns(["hash", "text", "keep_id", "n"]).to_batches()

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, chain = None, {}                       # the texts of one hash, by their bytes

        def entries() -> list[tuple]:
            return [(at, k, keep, n, hashlib.sha256(text).hexdigest()) for k, (text, (keep, n)) in enumerate(chain.items())]

        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
            columns = zip(*done, strict=True) if done else [[]] * 5
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                   ["hash", "chain_no", "keep_id", "group_size", "text_sha256"])

        for batch in batches:
            done = []
            columns = [batch[c].to_pylist() for c in ("hash", "keep_id", "n")]
            for hashed, keep, n, text in zip(*columns, batch["text"].cast(pa.binary()), strict=True):
                if hashed != at:
                    done += entries()
                    at, chain = hashed, {}
                text = text.as_py()
                held, size = chain.get(text, (None, 0))
                chain[text] = max((i for i in (held, keep) if i is not None), default=None), size + n
            yield batch_of(done)
        yield batch_of(entries())

    combined = rows.mapInArrow(combine, "hash bigint, text string, keep_id bigint, n bigint")
    owned = combined.repartition(_bucket(bits)).sortWithinPartitions("hash")
    return stored(owned.mapInArrow(own, INDEX), "index")


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """For each document, which copy of its text stays: the one with the largest ``doc_id``.

    Takes ``doc_id, text``; other columns are ignored. Texts are equal when
    their bytes are; null counts as empty. Returns one row per input row:
    ``doc_id, keep_id, group_size, kept, text_sha256``. Rows alike in
    ``doc_id`` and text are one document given twice and are marked alike; a
    null ``doc_id`` stays only if its group has no other.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    index = build_index(rows, bucket_bytes).withColumnRenamed("text_sha256", "of_sha256")
    own = rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    return own.join(index, F.col("text_sha256") == F.col("of_sha256")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
