"""Documents that repeat passages of a benchmark, also in another order.

Greedy string tiling: runs of five words that a document shares with an item
are seeds; the longest match of unmarked words is marked as a tile, again and
again, until no match of five words is left. Two things make a leak: tiles that
cover most of an item's words, so an item cut up and put together in another
order is found like a verbatim copy, or one tile too long to arise by chance, so
a quoted part of a long item is found too. Of a short item, a few common words
prove nothing unless they are all of it. Words are compared in lower case
without punctuation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cerrado.llm.wordhash import Words, slices, split

TILE = 5
COVERAGE = 0.6
QUOTE = 13            # so many words in a row do not agree by chance
FEW = 8               # fewer matched words prove nothing, unless they are the whole item
BLOCK_BYTES = 16 << 20
MATCHES = "doc_id bigint, item_id bigint, n_tiles int, matched_words int, item_words int, coverage double"


def normal_words(texts: pa.Array) -> Words:
    """Words of letters and digits, in lower case."""
    return split(pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string())), r"[^\p{L}\p{N}]+", " "))


def tiles(seeds: Iterable[tuple[int, int]], tile: int = TILE) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: (place in document, place in item, length), longest first.

    ``seeds`` are all places (i, j) where ``tile`` words agree. Each is the
    start of a match as long as its diagonal goes on; a match that loses words
    to a longer tile competes again with its longest free part.
    """
    diagonals: dict[int, list[int]] = {}
    for i, j in seeds:
        diagonals.setdefault(i - j, []).append(j)
    heap = []
    for shift, places in diagonals.items():
        places = sorted(places)
        begin = before = places[0]
        for j in [*places[1:], None]:
            if j is None or j != before + 1:
                heap.append((-(before + tile - begin), begin + shift, begin))
                begin = j
            before = j
    heapq.heapify(heap)
    in_document, in_item = set(), set()
    found = []
    while heap:
        length, i, j = heapq.heappop(heap)
        free = [i + k not in in_document and j + k not in in_item for k in range(-length)]
        if all(free):
            found.append((i, j, -length))
            in_document.update(range(i, i - length))
            in_item.update(range(j, j - length))
            continue
        run = 0
        for k, is_free in enumerate([*free, False]):
            if is_free:
                run += 1
                continue
            if run >= tile:
                heapq.heappush(heap, (-run, i + k - run, j + k - run))
            run = 0
    return found


class _Items:
    """One block of benchmark items with an index of their seeds."""

    def __init__(self, ids: list[int], texts: list[str | None], tile: int) -> None:
        words = normal_words(pa.array(texts, pa.large_string()))
        self.ids, self.tile, self.first = ids, tile, words.first
        grams, item = words.grams(tile), np.repeat(np.arange(len(ids)), np.diff(words.first))
        at = np.flatnonzero(np.arange(len(grams)) + tile <= words.first[1:][item]) if len(grams) else np.zeros(0, np.int64)
        order = at[np.argsort(grams[at], kind="stable")]
        self.seeds, self.places, self.owners = grams[order], order, item[order]
        self.hint = np.zeros(1 << 20, bool)
        self.hint[(self.seeds & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def matches(self, words: Words, coverage: float) -> Iterator[tuple]:
        """The place of each text that repeats an item, and the item with the extent of the match."""
        grams = words.grams(self.tile)
        hit = np.flatnonzero(self.hint[(grams & np.uint64((1 << 20) - 1)).astype(np.int64)])
        low, high = (np.searchsorted(self.seeds, grams[hit], side) for side in ("left", "right"))
        hit, low, high = (x[high > low] for x in (hit, low, high))
        doc = np.searchsorted(words.first, hit, side="right") - 1
        inside = hit + self.tile <= words.first[doc + 1]
        shared: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for i, d, a, b in zip(hit[inside], doc[inside], low[inside], high[inside], strict=True):
            for k in range(a, b):
                item = int(self.owners[k])
                shared.setdefault((int(d), item), []).append((int(i - words.first[d]), int(self.places[k] - self.first[item])))
        for (d, item), seeds in shared.items():
            n = int(self.first[item + 1] - self.first[item])
            places = len({j for _, j in seeds})
            if min(n, places * self.tile) < coverage * n and places + self.tile - 1 < QUOTE:
                continue
            found = tiles(seeds, self.tile)
            matched = sum(length for _, _, length in found)
            if matched >= min(n, max(FEW, coverage * n)) or found[0][2] >= QUOTE:
                yield d, self.ids[item], len(found), matched, n, matched / n


def _blocks(items: DataFrame, limit: int) -> Iterator[tuple[list[int], list[str | None]]]:
    ids, texts, held = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        held += len(row.text or "") + 1
        if held >= limit:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def find_leaks(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE, tile: int = TILE,
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pairs of a document (``doc_id, text``) and a benchmark item (``item_id, text``) it repeats.

    A pair is returned when tiles of at least ``tile`` words cover ``coverage``
    of the item's words and ``FEW`` words or the whole item, or when one tile
    has ``QUOTE`` words or more, whatever the item's length: ``doc_id, item_id,
    n_tiles, matched_words, item_words, coverage``. Clean documents have no
    row. The benchmark is the query set: it goes to the tasks in blocks of
    ``block_bytes``, each run against all documents, which are never shuffled.
    Null and empty texts match nothing, nor do items with fewer than ``tile``
    words; repeated rows are reported each; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text")
    found = spark.createDataFrame([], MATCHES)
    for ids, texts in _blocks(items, block_bytes):
        block = spark.sparkContext.broadcast((ids, texts))

        def scan(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = _Items(*block.value, tile)
            for batch in batches:
                for part in slices(batch, "text"):
                    rows = list(index.matches(normal_words(part["text"]), coverage))
                    place, *columns = list(zip(*rows, strict=True)) or [[]] * 6
                    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
                    yield pa.record_batch([part["doc_id"].take(pa.array(place, pa.int64())).cast(pa.int64()),
                                           *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]],
                                          ["doc_id", "item_id", "n_tiles", "matched_words", "item_words", "coverage"])

        found = found.unionByName(rows.mapInArrow(scan, MATCHES))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents that repeat no benchmark item by the rules of ``find_leaks``, with all their columns.

    Leaks are dropped where they are found, so texts are not shuffled.
    Documents without text stay, and so do repeated rows of clean ones.
    """
    for ids, texts in _blocks(items, block_bytes):
        block = docs.sparkSession.sparkContext.broadcast((ids, texts))

        def keep(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = _Items(*block.value, TILE)
            for batch in batches:
                for part in slices(batch, "text"):
                    clean = np.ones(len(part), bool)
                    clean[[place for place, *_ in index.matches(normal_words(part["text"]), coverage)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
