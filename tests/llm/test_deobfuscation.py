"""Words disguised by one look-alike, at every place of the word."""

import pyarrow as pa

from cerrado.llm import deobfuscation


def test_look_alikes_at_every_place(spark):
    # Made-up texts.
    words = ["idiot", "loser", "crap", "hate", "moron", "stupid", "asshole"]
    text = "what a plain text with some words of all kinds, they hate the loser and the idiot, more crap from a stupid moron or asshole"
    model = deobfuscation.character_model(spark.createDataFrame([(text,)] * 50, "text string"))
    signs = {"o": "0", "i": "1", "e": "3", "a": "4", "s": "5", "t": "7"}
    swapped = [(w[:k] + signs[c] + w[k + 1:], w) for w in words for k, c in enumerate(w) if c in signs]
    assert {"idi0t", "idio7", "los3r", "cr4p", "h4te", "hat3", "asshol3"} <= {x for x, _ in swapped}
    found = deobfuscation.restored_texts(pa.array([f"you {x}, go" for x, _ in swapped]), model, {}).to_pylist()
    assert found == [f"you {w}, go" for _, w in swapped]
    plain = ["what a loser!", "some (plain) words", "text 20 of 1980", "all kinds*"]
    assert deobfuscation.restored_texts(pa.array(plain), model, {}).to_pylist() == plain
