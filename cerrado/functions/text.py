"""Column expressions for bulletin text, file names and links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month names (both spellings of March) and abbreviations, with their numbers.
MONTH_NAMES = [("janeiro", 1), ("fevereiro", 2), ("março", 3), ("marco", 3), ("abril", 4), ("maio", 5),
               ("junho", 6), ("julho", 7), ("agosto", 8), ("setembro", 9), ("outubro", 10),
               ("novembro", 11), ("dezembro", 12)]
MONTH_ABBREVIATIONS = [("jan", 1), ("fev", 2), ("mar", 3), ("abr", 4), ("mai", 5), ("jun", 6), ("jul", 7),
                       ("ago", 8), ("set", 9), ("out", 10), ("nov", 11), ("dez", 12)]

# Upper-case stems that mark a violent-death kind rather than a place.
DEATH_KIND_STEMS = ["HOMICID", "FEMINIC", "LATROC", "LESÃO", "CONFRONTO"]

# A leading name (letters, accented ones included, and spaces) followed by spaces and a digit run.
RECORD_LINE = r"^([\p{L} ]+?) +(\d+)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_path_segment(url) -> Column:
    return F.element_at(F.split(_c(url), "/"), -1)


def _substr_or_null(text: Column, pattern: str, group: int = 0) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def year_from_file_name(name) -> Column:
    """``YY.MM_`` means 20YY; else the first ``20NN``; else NULL."""
    n = _c(name)
    short = _substr_or_null(n, r"(\d{2})\.\d{2}_", 1)
    full = _substr_or_null(n, r"(20\d{2})", 1)
    return F.coalesce(F.lit(2000) + short.cast("int"), full.cast("int"))


def month_from_file_name(name) -> Column:
    """First full month name found, else first abbreviation, else ``[-_]NN[-_.]`` if 1..12, else NULL."""
    n = _c(name)
    expr = None
    for word, num in MONTH_NAMES + MONTH_ABBREVIATIONS:
        cond = n.contains(word)
        expr = F.when(cond, F.lit(num)) if expr is None else expr.when(cond, F.lit(num))
    digits = _substr_or_null(n, r"[-_](\d{2})[-_.]", 1).cast("int")
    return expr.otherwise(F.when(digits.between(1, 12), digits))


def first_year(text) -> Column:
    """First ``20NN`` in the text as an integer, else NULL."""
    return _substr_or_null(_c(text), r"(20\d{2})", 1).cast("int")


def semester_from_text(text) -> Column:
    """``1º semestre`` / ``1o semestre`` / ``semestre 2`` (any case) read as 1 or 2, else NULL."""
    t = F.lower(_c(text))
    before = _substr_or_null(t, r"([12])\s*[ºo]\s*semestre", 1)
    after = _substr_or_null(t, r"semestre\s*([12])", 1)
    return F.coalesce(before, after).cast("int")


def absolute_url(href, page_url) -> Column:
    """Keep ``http…`` links; prefix ``/…`` links with the page's scheme and host; keep others."""
    h = _c(href)
    host = F.regexp_extract(_c(page_url), r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]+)", 1)
    return F.when(h.startswith("http"), h).when(h.startswith("/"), F.concat(host, h)).otherwise(h)


def is_text_cell(cell: Column) -> Column:
    """A non-NULL cell that, trimmed, contains a letter."""
    return cell.isNotNull() & F.trim(cell).rlike(r"\p{L}")


def digits_after_removing_separators(cell: Column) -> Column:
    """The cell with ``.`` and ``,`` removed, when what remains is all digits; else NULL."""
    s = F.regexp_replace(F.trim(cell), r"[.,]", "")
    return F.when(s.rlike(r"^\d+$"), s)


def clean_place_name(name) -> Column:
    """Remove parenthesised groups that contain a digit, then trim."""
    return F.trim(F.regexp_replace(_c(name), r"\([^()]*\d[^()]*\)", ""))


def repair_ocr_digits(text) -> Column:
    """Read OCR slips as zero: ``O)``, then ``O``, then ``)``."""
    t = _c(text)
    return F.replace(F.replace(F.replace(t, F.lit("O)"), F.lit("0")), F.lit("O"), F.lit("0")), F.lit(")"), F.lit("0"))


def contains_any(text: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def is_json_object(text) -> Column:
    """Whether the whole text is one JSON object; the types of its values don't matter.

    A parser may stop after the first value, so the text is read as the first
    of two list items: whatever follows the object then breaks the list.
    """
    t = _c(text)
    items = F.from_json(F.concat(F.lit("["), t, F.lit(",0]")), "array<string>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce(t.rlike(r"^\s*\{") & (F.size(items) == 2), F.lit(False))


def parse_count(text) -> Column:
    """An integer from a text count: spaces trimmed, ``.`` thousands separators removed; else NULL."""
    s = F.regexp_replace(F.trim(_c(text)), r"\.", "")
    return F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("bigint"))
