"""Restoring words that were disguised with look-alike characters, spacing or repeated letters.

A noisy-channel model: a disguised word is a plain word that passed a channel
which swaps letters for look-alikes, puts separators between letters and
repeats letters. The most likely plain word under a character language model
of the corpus is found with the Viterbi algorithm over the lattice of readings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cerrado.llm.wordhash import slices

# What letters a character may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": "aeiou", "v": "vu"}
SWAP_COST, REPEAT_COST = 1.0, 0.5
DOUBLE_COST = 4.0     # of leaving out a letter that stands there only twice, as many plain words have double letters
# What it costs to read a sign as itself. Inside a word that is rare; around it stand numbers and, free of cost, punctuation.
INSIDE_COST, AROUND_COST, PUNCTUATION = 12.0, 2.0, "!(*+"

_SIGN = r"[0-9@$!|+(€£*]"
DISGUISED = re.compile(
    rf"(?<![\w@$!|+(€£*])(?:(?:[^\W\d_]([ .\-_*'])(?:[^\W\d_]|{_SIGN})(?:\1(?:[^\W\d_]|{_SIGN}))+(?!\w))"      # s p a c e d
    rf"|(?=[^\W\d_]*{_SIGN})(?={_SIGN}*[^\W\d_])(?:[^\W\d_]|{_SIGN})+"                                            # l00k-alik3s anywhere
    r"|[^\W\d_]*([^\W\d_])\2\2[^\W\d_]*)")                                                                      # repeeeated
MAYBE = r"[\p{L}][0-9@$!|+(€£*]|[0-9@$!|+(€£*][\p{L}]|(^|[^\p{L}])[\p{L}][ .\-_*'][\p{L}0-9@$!|*][ .\-_*'][\p{L}0-9@$!|*]([^\p{L}]|$)" \
    + "".join(f"|{c}{c}{c}" for c in "abcdefghijklmnopqrstuvwxyz")

# Bytes of lower-case text by class: 0 for anything between words, then a-z, then each byte of other letters.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[128:] = np.arange(27, 155)
_CLASSES = 155


class CharacterModel:
    """Probability of each byte of a word given the two before it."""

    def __init__(self, counts: dict[int, int]) -> None:
        table = np.zeros(_CLASSES**3, np.float32)
        if counts:
            table[np.fromiter(counts.keys(), np.int64)] = np.fromiter(counts.values(), np.float64)
        table = table.reshape(_CLASSES**2, _CLASSES)
        self.cost = (-np.log((table + 0.05) / (table.sum(1, keepdims=True) + 0.05 * _CLASSES))).astype(np.float16)

    def step(self, before: int, letter: str) -> tuple[int, float]:
        """The state after a letter, and its cost; a state is the classes of the last two bytes."""
        cost = 0.0
        for byte in letter.encode():
            c = int(_CLASS[byte])
            cost += float(self.cost[before, c])
            before = before % _CLASSES * _CLASSES + c
        return before, cost


def restore(word: str, model: CharacterModel) -> str:
    """The most likely plain word behind a disguised one, both in lower case."""
    separated = len(word) > 4 and not word[1].isalnum() and word[1::2] == word[1] * (len(word) // 2)
    letters = word[::2] if separated else word
    paths: dict[tuple[int, str], tuple[float, str]] = {(0, ""): (0.0, "")}
    plain = [k for k, c in enumerate(letters) if c.isalpha()]
    for k, seen in enumerate(letters):
        after: dict[tuple[int, str], tuple[float, str]] = {}
        around = plain and (k > plain[-1] or k < plain[0] and (plain[0] > 1 or seen in PUNCTUATION))
        readings = [(seen, 0.0 if seen.isalpha() or around and seen in PUNCTUATION else AROUND_COST if around else INSIDE_COST)]
        readings += [(r, SWAP_COST) for r in LOOKALIKES.get(seen, "") if r != seen]
        often = seen * 3 in letters[max(0, k - 2):k + 3] or not seen.isalpha() and letters[k - 1:k] == seen
        for (state, last), (cost, text) in paths.items():
            options = [(*model.step(state, r), r, c) for r, c in readings]
            if last and any(r == last for r, _ in readings):
                options.append((state, 0.0, "", REPEAT_COST if often else DOUBLE_COST))       # the same letter once more
            for to, price, r, c in options:
                key, total = (to, r or last), cost + price + c
                if key not in after or total < after[key][0]:
                    after[key] = total, text + r
        paths = after
    return min((cost + model.step(state, " ")[1], text) for (state, _), (cost, text) in paths.items())[1]


def restored_texts(texts: pa.Array, model: CharacterModel, known: dict[str, str]) -> pa.Array:
    """Lower-case texts with disguised words restored. ``known`` keeps restored words between calls."""
    lower = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    suspects = np.flatnonzero(pc.match_substring_regex(lower, MAYBE).to_numpy(zero_copy_only=False))
    if not len(suspects):
        return lower

    def plain(match: re.Match) -> str:
        word = match[0]
        if word not in known:
            if len(known) > 200_000:
                known.clear()
            known[word] = restore(word, model)
        return known[word]

    fixed = [DISGUISED.sub(plain, t) for t in lower.take(pa.array(suspects)).to_pylist()]
    mask = np.zeros(len(lower), bool)
    mask[suspects] = True
    return pc.replace_with_mask(lower, pa.array(mask), pa.array(fixed, pa.large_string()))


def character_model(docs: DataFrame) -> CharacterModel:
    """Counts of three bytes in a row over the whole text of all documents.

    Each task sends one row for each sequence it met; the sum has one row per
    sequence of letters, which the alphabet bounds, not the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CLASSES**3, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                text = " ".join(pc.utf8_lower(part["text"].drop_null()).to_pylist()).encode()
                kinds = _CLASS[np.frombuffer(b"  " + text + b" ", np.uint8)]     # two spaces start the first word
                grams = (kinds[:-2] * _CLASSES + kinds[1:-1]) * _CLASSES + kinds[2:]
                total += np.bincount(grams, minlength=_CLASSES**3)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["gram", "n"])

    counts = docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    return CharacterModel({r.gram: r.n for r in counts.toLocalIterator()})
