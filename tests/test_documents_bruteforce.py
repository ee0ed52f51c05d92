"""Document jobs against plain-Python versions of the same rules, over whole tables."""

import json
import os
import re

import pandas as pd
import pytest

from cerrado.plans import bulletins as b
from cerrado.sources.tables import read_table

SCALES = ["sf0.01", "sf0.1", "odd"]
MONTHS = [("janeiro", 1), ("fevereiro", 2), ("março", 3), ("marco", 3), ("abril", 4), ("maio", 5), ("junho", 6),
          ("julho", 7), ("agosto", 8), ("setembro", 9), ("outubro", 10), ("novembro", 11), ("dezembro", 12)]
ABBR = [("jan", 1), ("fev", 2), ("mar", 3), ("abr", 4), ("mai", 5), ("jun", 6), ("jul", 7), ("ago", 8),
        ("set", 9), ("out", 10), ("nov", 11), ("dez", 12)]
STEMS = ["HOMICID", "FEMINIC", "LATROC", "LESÃO", "CONFRONTO"]


def record_line(line):
    """(name, count) of a ``NAME count`` line: letters and spaces, then spaces, then digits."""
    head = re.match(r"^((?:[^\W\d_]| )+?) +(\d+)", line)
    if not head:
        return None
    name = head.group(1).strip()
    if not name:
        return None
    return name, int(head.group(2))


def periods(pages):
    out = {}
    for doc_id, url in pages.groupby("doc_id").url.min().items():
        f = url.split("/")[-1].lower()
        m = re.search(r"(\d{2})\.\d{2}_", f)
        ano = 2000 + int(m.group(1)) if m else (int(re.search(r"20\d{2}", f).group(0)) if re.search(r"20\d{2}", f)
                                                 else None)
        mes = next((n for w, n in MONTHS if w in f), None) or next((n for w, n in ABBR if w in f), None)
        if mes is None:
            d = re.search(r"[-_](\d{2})[-_.]", f)
            mes = int(d.group(1)) if d and 1 <= int(d.group(1)) <= 12 else None
        out[doc_id] = (url, ano, mes)
    return out


def sections(pages):
    rows = []
    for r in pages[pages.page_no == 1].itertuples():
        section = None
        for i, line in enumerate(r.text.split("\n"), 1):
            low = line.lower()
            if "furto" in low:
                section = "furto"
                continue
            if "roubo" in low:
                section = "roubo"
                continue
            rec = record_line(line)
            if rec and section and rec[0].upper() not in ("TOTAL", "SUBTOTAL", "ESTADO", "SC", "SANTA CATARINA") \
                    and rec[1] > 0:
                rows.append((r.doc_id, r.page_no, i, section, rec[0], rec[1]))
    return rows


def deaths(pages):
    rows = []
    for r in pages[pages.page_no == 2].itertuples():
        for i, line in enumerate(r.text.split("\n"), 1):
            rec = record_line(line)
            if rec and rec[1] > 0 and rec[0].upper() not in ("TOTAL", "SUBTOTAL", "ESTADO", "SC", "CVLI"):
                kind = any(s in rec[0].upper() for s in STEMS)
                rows.append((r.doc_id, r.page_no, i, None if kind else rec[0], rec[0] if kind else None, rec[1]))
    return rows


def _pages(root):
    return pd.read_parquet(os.path.join(root, "bulletin_pages.parquet")).drop_duplicates(["doc_id", "page_no"])


def _rows(df):
    return sorted((tuple(None if (v is None or (isinstance(v, float) and pd.isna(v))) else v for v in r)
                   for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_text_extractors(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    pages = _pages(root)
    sp = read_table(spark, root, "bulletin_pages")
    assert _rows(b.section_lines(sp)) == sorted(sections(pages), key=repr)
    assert _rows(b.death_lines(sp)) == sorted(deaths(pages), key=repr)
    per = periods(pages)
    assert _rows(b.bulletin_periods(sp)) == sorted([(d, *v) for d, v in per.items()], key=repr)
    # One file per period: the least yielding document of each (year, month).
    recs = [(d, p, l, c, m, None, q) for d, p, l, c, m, q in sections(pages)]
    recs += [(d, p, l, "mortes_violentas", m, t, q) for d, p, l, m, t, q in deaths(pages)]
    yielding = sorted({r[0] for r in recs})
    keep, seen = set(), set()
    for d in yielding:
        _, ano, mes = per[d]
        key = (ano, mes) if ano is not None else ("own", d)
        if key not in seen:
            seen.add(key)
            keep.add(d)
    expected = [(d, p, l, c, per[d][1], per[d][2], m, t, q, per[d][0]) for d, p, l, c, m, t, q in recs if d in keep]
    assert _rows(b.extract_bulletins(sp)) == sorted(expected, key=repr)


def _text_cell(c):
    return c is not None and re.search(r"[^\W\d_]", c.strip()) is not None


def _sep_digits(c):
    if c is None:
        return None
    s = re.sub(r"[.,]", "", c.strip())
    return s if re.fullmatch(r"\d+", s) else None


def _table_cells(root, page):
    cells = pd.read_parquet(os.path.join(root, "bulletin_cells.parquet"))
    cells = cells[cells.page_no == page].drop_duplicates(["doc_id", "page_no", "table_no", "row_no"])
    sizes = cells.groupby(["doc_id", "table_no"]).size()
    big = set(sizes[sizes >= 2].index)
    return [r for r in cells.itertuples() if (r.doc_id, r.table_no) in big]


@pytest.mark.parametrize("scale", SCALES)
def test_table_extractors(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    sc = read_table(spark, root, "bulletin_cells")
    p1, p2 = _table_cells(root, 1), _table_cells(root, 2)

    state = []
    for r in p1:
        cells = list(r.cells)
        joined = " ".join(c for c in cells if c is not None).lower()
        hit = [w for w in ("roubo", "furto") if w in joined]
        digits = [_sep_digits(c) for c in cells if _sep_digits(c) is not None]
        q = int(digits[-1]) if digits else 0
        if len(hit) == 1 and q > 0:
            state.append((r.doc_id, r.table_no, r.row_no, hit[0], "Estado", q, json.dumps(cells, ensure_ascii=False,
                                                                                         separators=(",", ":"))))
    assert _rows(b.state_totals(sc)) == sorted(state, key=repr)

    headers = {(r.doc_id, r.table_no): " ".join(c for c in r.cells if c is not None).lower()
               for r in p1 if r.row_no == 0}
    theft = []
    for r in p1:
        h = headers.get((r.doc_id, r.table_no))
        if r.row_no == 0 or h is None:
            continue
        cat = "roubo" if "roubo" in h else ("furto" if "furto" in h else None)
        cells = list(r.cells)
        muni = next((c.strip() for c in cells if _text_cell(c) and len(c.strip()) > 2
                     and c.strip().upper() not in ("TOTAL", "SUBTOTAL", "MUNICÍPIO", "MUNICIPIO")), None)
        nums = [int(_sep_digits(c)) for c in cells if _sep_digits(c) is not None and 1 <= int(_sep_digits(c)) <= 99999]
        if cat and muni and nums:
            theft.append((r.doc_id, r.table_no, r.row_no, cat, muni, nums[-1]))
    assert _rows(b.theft_rows_by_header(sc)) == sorted(theft, key=repr)

    vd = []
    for r in p2:
        if r.row_no == 0:
            continue
        cells = list(r.cells)
        idx = next((i for i, c in enumerate(cells) if _text_cell(c) and len(c.strip()) > 3), None)
        if idx is None:
            continue
        muni = re.sub(r"\([^()]*\d[^()]*\)", "", cells[idx].strip()).strip()
        kind = next((c.strip() for c in cells[idx + 1:] if _text_cell(c)
                     and any(k in c.strip().lower() for k in ("homicidio", "latrocinio", "morte"))), "Morte violenta")
        digits = [c.strip() for c in cells if c is not None and re.fullmatch(r"\d+", c.strip())]
        q = int(digits[-1]) if digits else None
        if muni and q and q > 0:
            vd.append((r.doc_id, r.table_no, r.row_no, muni, kind, q))
    assert _rows(b.violent_death_rows(sc)) == sorted(vd, key=repr)
