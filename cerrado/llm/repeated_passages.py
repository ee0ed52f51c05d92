"""Removing passages that already stand earlier in the corpus.

A passage is a window of consecutive words. Windows that occur twice are the
inner nodes of that depth in a suffix tree over all texts. Instead of building
the tree, each suffix is reduced to the fingerprint of its path down to that
depth, so equal nodes meet by their key, and the first suffix under a node is
the original.

Most suffixes have no partner, and these never leave the task that reads them:
a window is named after the smallest hash of eight words in it, which equal
windows share, and only windows with a name that occurs again are compared. The
names that do are kept in a bit map of bounded size. Where a corpus has more of
them than it can tell apart, more windows are compared, with the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cerrado.llm.wordhash import Words, mix, slices, split

WINDOW = 20
NAMED_BY = 8
MAX_BITS = 30                      # of the bit map's size in bits, so it never takes more than 128 MB
_BLOCKS = 12                       # the map is made in as many parts as a number of this many bits tells apart
_PLACE = np.uint64((1 << 22) - 1)
NO_ID = 2**63 - 1                  # stands for a null doc_id, which comes after all others


def _named_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that lie in one text: their first words, names, and whether the naming words are others than in the window before."""
    n = len(words.hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    grams = words.grams(NAMED_BY)
    least = (grams & ~_PLACE) | (np.arange(len(grams), dtype=np.uint64) & _PLACE)
    width, span = 1, window - NAMED_BY + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    counts = np.diff(words.first)
    last = np.repeat(words.first[1:] - window, counts)[:n]
    at = np.flatnonzero(np.arange(n) <= last)
    least = least[at]
    base = at & ~int(_PLACE)
    place = base + (least & _PLACE).astype(np.int64)
    place += np.where(place < at, int(_PLACE) + 1, 0)
    new = np.ones(len(at), bool)
    new[1:] = place[1:] != place[:-1]
    return at, grams[place], new


def _bits(names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bits for each name, both in the part of the map that its first bits choose."""
    part = names >> np.uint64(64 - _BLOCKS) << np.uint64(size - _BLOCKS)
    inner = np.uint64((1 << (size - _BLOCKS)) - 1)
    return part | (names & inner), part | ((names >> np.uint64(20)) * np.uint64(0x9E3779B1) >> np.uint64(7) & inner)


def _repeated_names(docs: DataFrame, window: int) -> tuple[int, np.ndarray]:
    """A bit map of the names that stand at more than one place."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, names, new = _named_windows(split(part["text"]), window)
                names, n = np.unique(names[new], return_counts=True)
                yield pa.record_batch([pa.array(names.view(np.int64)), pa.array(np.minimum(n, 2).astype(np.int32))], ["name", "n"])

    repeated = docs.select("text").mapInArrow(count, "name bigint, n int").groupBy("name").agg(F.sum("n").alias("n")).where("n > 1")
    blocks = repeated.select("name", F.shiftrightunsigned("name", 64 - _BLOCKS).alias("block"))
    total = docs.select(F.sum(F.length("text"))).first()[0] or 0
    size = int(min(MAX_BITS, max(18, np.ceil(np.log2(total / 8 + 1)))))

    def draw(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << (size - _BLOCKS), np.uint8)
        for at in _bits(table["name"].to_numpy().view(np.uint64), size):
            bits[(at & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
        return pa.table({"block": table["block"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    drawn = blocks.groupBy("block").applyInArrow(draw, "block bigint, bits binary")
    whole = np.zeros((1 << _BLOCKS, 1 << (size - _BLOCKS - 3)), np.uint8)
    for row in drawn.toLocalIterator():
        whole[row.block] = np.frombuffer(row.bits, np.uint8)
    return size, whole.ravel()


def _later_windows(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, text_part, start`` of each window that also starts earlier."""
    size, bits = _repeated_names(docs, window)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = split(part["text"])
                at, names, _ = _named_windows(words, window)
                hit = np.ones(len(at), bool)
                for bit in _bits(names, size):
                    hit &= (known[(bit >> np.uint64(3)).astype(np.int64)] >> (7 - (bit & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
                at = at[hit]
                doc = np.searchsorted(words.first, at, side="right") - 1
                ids = part["doc_id"].to_numpy()[doc]
                place = (part["text_part"].to_numpy().astype(np.int64)[doc] << 32) | (at - words.first[doc])
                one, other = words.grams(window)[at], words.grams(window, seed=1)[at]
                # Of equal windows in this part only the first has to meet those of other tasks.
                order = np.lexsort((place, ids, other, one))
                one, other, ids, place = (x[order] for x in (one, other, ids, place))
                later, again = _after_first(one, other, ids, place, None)[:2]
                # The others are known already; they only need a short key that spreads them over the tasks.
                one = np.where(later, mix(place.view(np.uint64) + ids.view(np.uint64)) & np.uint64(0xFFFF), one)
                other = np.where(later, np.uint64(0), other)
                kept = ~again
                yield pa.record_batch([pa.array(x[kept]) for x in (one.view(np.int64), other.view(np.int64), ids, place, later)],
                                      ["one", "other", "doc_id", "place", "later"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not len(batch):
                continue
            one, other, ids, place = (batch[c].to_numpy() for c in ("one", "other", "doc_id", "place"))
            later, _, before = _after_first(one, other, ids, place, before)
            later |= batch["later"].to_numpy(zero_copy_only=False)
            yield pa.record_batch([pa.array(ids[later]), pa.array((place[later] >> 32).astype(np.int32)), pa.array((place[later] & 0xFFFFFFFF).astype(np.int32))],
                                  ["doc_id", "text_part", "start"])

    found = docs.mapInArrow(find, "one bigint, other bigint, doc_id bigint, place bigint, later boolean")
    keys = ["one", "other", "doc_id", "place"]
    return found.repartition("one", "other").sortWithinPartitions(*keys).mapInArrow(meet, "doc_id bigint, text_part int, start int")


def _after_first(one, other, ids, place, before):
    """In sorted windows: which come after the first of their kind, which repeat a row before them, and the first of the last kind."""
    n = len(one)
    if not n:
        return np.zeros(0, bool), np.zeros(0, bool), before
    new = np.ones(n, bool)
    new[1:] = (one[1:] != one[:-1]) | (other[1:] != other[:-1])
    if before is not None and (one[0], other[0]) == before[:2]:
        new[0] = False
    first = np.maximum.accumulate(np.where(new, np.arange(n), -1))
    first_id, first_place = np.where(first >= 0, ids[first], before[2] if before else 0), np.where(first >= 0, place[first], before[3] if before else 0)
    later = (ids != first_id) | (place != first_place)
    again = np.zeros(n, bool)
    again[1:] = ~new[1:] & (ids[1:] == ids[:-1]) & (place[1:] == place[:-1])
    return later, again, (one[-1], other[-1], first_id[-1], first_place[-1])


def _without(words: Words, removed: np.ndarray) -> list[bytes]:
    """The words of each text that are not removed, joined by one space."""
    kept = np.flatnonzero(~removed)
    doc = np.searchsorted(words.first, kept, side="right") - 1
    step = np.zeros(len(words.data) + 2, np.int8)
    # A word that another one of its text follows takes the byte after it along, as the space between them.
    follows = np.zeros(len(kept), bool)
    follows[:-1] = doc[1:] == doc[:-1]
    step[words.start[kept]] += 1
    np.add.at(step, words.end[kept] + follows, -1)
    mask = np.cumsum(step[:len(words.data)], dtype=np.int8) > 0
    data = words.data.copy()
    data[words.end[kept[follows]]] = 32
    ends = np.concatenate([[0], np.cumsum(mask)])
    out, data = [b""] * (len(words.first) - 1), data[mask].tobytes()
    cuts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if len(doc) else np.zeros(0, np.int64)
    for a, b in zip(cuts, [*cuts[1:], len(doc)], strict=True):
        out[doc[a]] = data[ends[words.start[kept[a]]]:ends[words.end[kept[b - 1]]]]
    return out


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the words of windows that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or in the same one
    further ahead; all windows are judged on the texts as given. Takes
    ``doc_id, text``; other columns are ignored. Returns one row per input row:
    ``doc_id, n_words, n_removed, kept_text``, the words that stay, joined by
    one space, and its ``kept_sha256``. Words are runs of characters other than
    white space. Null and short texts lose nothing. Rows alike in ``doc_id``
    and text count as one document; a null ``doc_id`` comes after all others.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                       (F.coalesce(F.xxhash64("text"), F.lit(0)) % (1 << 15)).cast("int").alias("text_part"), "text")
    starts = _later_windows(rows, window).groupBy(F.col("doc_id").alias("of_doc"), F.col("text_part").alias("of_part")).agg(
        F.collect_list("start").alias("starts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split(part["text"])
                lists = part["starts"]
                begin = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                begin += np.repeat(words.first[:-1], np.asarray(lists.value_lengths().fill_null(0)))
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + window, -1)
                removed = np.cumsum(change)[:-1] > 0
                total = np.concatenate([[0], np.cumsum(removed)])
                texts = _without(words, removed)
                ids = part["doc_id"].to_numpy()
                yield pa.record_batch(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(np.diff(words.first)), pa.array(np.diff(total[words.first])),
                     pa.array(texts, pa.binary()).cast(pa.string()), pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    same = (F.col("doc_id") == F.col("of_doc")) & (F.col("text_part") == F.col("of_part"))
    return rows.join(starts, same, "left").select("doc_id", "text", "starts").mapInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, kept_sha256 string")
