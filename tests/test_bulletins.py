import pytest
from pyspark.sql import functions as F

from cerrado.plans import bulletins as b

# Bulletin page text made up for the test.
PAGE1 = "\n".join(["BOLETIM MARÇO 2023", "ABC 5", "FURTO", "SÃO JOÃO 1.234", "TOTAL 99", "ALTO RIO 0",
                   "ALTO RIO 12", "ROUBO E FURTO", "VILA X 3", "ROUBO", "VILA Y 7 extra", "SANTA CATARINA 50",
                   "  ", "NOVA 8"])
PAGE2 = "\n".join(["MORTES VIOLENTAS (CVLI)", "HOMICIDIO DOLOSO 4", "HOMICÍDIO DOLOSO 3", "LESÃO CORPORAL 2",
                   "SERRA 9", "CVLI 15", "SERRA 0"])


def _pages(spark, extra=()):
    rows = [(1, 1, "https://h.example/a/23.02_boletim_mensal.pdf", PAGE1),
            (1, 2, "https://h.example/a/23.02_boletim_mensal.pdf", PAGE2),
            (2, 1, "https://h.example/b/boletim_marco_2023.pdf", PAGE1),
            (3, 1, "https://h.example/c/indicadores_2023-03-x.pdf", PAGE1),
            (4, 1, "https://h.example/d/semdata.pdf", "   \n  "),
            *extra]
    return spark.createDataFrame(rows, "doc_id long, page_no int, url string, text string")


def test_periods(spark):
    p = {r.doc_id: (r.ano, r.mes) for r in b.bulletin_periods(_pages(spark)).collect()}
    assert p == {1: (2023, None), 2: (2023, 3), 3: (2023, 3), 4: (None, None)}


def test_section_lines(spark):
    rows = b.section_lines(_pages(spark).where("doc_id = 1")).orderBy("line_no").collect()
    assert [(r.line_no, r.categoria, r.municipio, r.quantidade) for r in rows] == [
        (4, "furto", "SÃO JOÃO", 1), (7, "furto", "ALTO RIO", 12), (9, "furto", "VILA X", 3),
        (11, "roubo", "VILA Y", 7), (14, "roubo", "NOVA", 8)]


def test_death_lines(spark):
    rows = b.death_lines(_pages(spark)).orderBy("line_no").collect()
    assert [(r.municipio, r.tipo, r.quantidade) for r in rows] == [
        (None, "HOMICIDIO DOLOSO", 4), ("HOMICÍDIO DOLOSO", None, 3), (None, "LESÃO CORPORAL", 2), ("SERRA", None, 9)]


def test_one_file_per_period_and_audit(spark):
    pages = _pages(spark)
    rec = b.extract_bulletins(pages)
    assert sorted(r.doc_id for r in rec.select("doc_id").distinct().collect()) == [1, 2]
    audit = {r.doc_id: (r.status, r.registros_inseridos, r.registros_ignorados) for r in b.bulletin_audit(pages).collect()}
    assert audit == {1: ("sucesso", 9, 0), 2: ("sucesso", 5, 0), 3: ("ignorado", 0, 5), 4: ("erro", 0, 0)}
    s = b.run_summary(b.bulletin_audit(pages)).first()
    assert (s.total_execucoes, s.sucesso, s.erro) == (4, 2, 1)


def test_incident_stats_and_empty(spark):
    rec = b.extract_bulletins(_pages(spark))
    st = b.incident_stats(rec).first()
    assert st.total_registros == 14 and st.municipios == 7
    empty = b.incident_stats(rec.limit(0)).first()
    assert (empty.total_ocorrencias, empty.total_registros, empty.municipios, empty.media_por_municipio) == (0, 0, 0, 0.0)


def test_validate_places_equals_substring_rule(spark):
    names = ["PORTO NOVO", "SÃO JOÃO DA SERRA", "XYZ", "SÃO JOÃO", "NOVA TOTAL", "ab", "ALTO RIO 3", "JOÃO"]
    cands = spark.createDataFrame([(n,) for n in names], "name string")
    gaz = spark.createDataFrame([("SÃO JOÃO",), ("ALTO RIO",), ("NOVA",)], "place string")
    got = sorted(r.name for r in b.validate_places(cands, gaz).collect())
    want = sorted(n for n in names if len(n) >= 3 and any(c.isalpha() for c in n)
                  and not any(t in n.upper().strip() for t in b.BLOCKED_PLACE_TERMS)
                  and any(g in n.upper().strip() for g in ["SÃO JOÃO", "ALTO RIO", "NOVA"]))
    assert got == want


def test_cell_extractors(spark):
    rows = [(1, 1, 1, 0, ["Natureza", "Roubo", "Total"]),
            (1, 1, 1, 1, ["CAMPO (1 — 2)", "x", "1.541"]),
            (1, 1, 1, 2, ["TOTAL", "SÃO JOSÉ", "12,5"]),
            (1, 1, 2, 0, ["Roubo e furto"]),
            (1, 2, 1, 0, ["REGIÃO", "MUNICÍPIO", "NATUREZA DA MORTE VIOLENTA", "VÍTIMAS"]),
            (1, 2, 1, 1, ["Sul", "CAMPO (1 — 2)", "Latrocinio", "2"]),
            (1, 2, 1, 2, [None, "", "HOMICIDIO", "3"]),
            (1, 2, 1, 3, ["Oeste", "SERRA", "Outro", "0"])]
    cells = spark.createDataFrame(rows, "doc_id long, page_no int, table_no int, row_no int, cells array<string>")
    theft = [(r.row_no, r.categoria, r.municipio, r.quantidade) for r in
             b.theft_rows_by_header(cells).orderBy("row_no").collect()]
    assert theft == [(1, "roubo", "CAMPO (1 — 2)", 1541), (2, "roubo", "SÃO JOSÉ", 125)]
    state = [(r.row_no, r.categoria, r.quantidade) for r in b.state_totals(cells).orderBy("row_no").collect()]
    assert state == []
    deaths = [(r.row_no, r.municipio, r.tipo, r.quantidade) for r in
              b.violent_death_rows(cells).orderBy("row_no").collect()]
    assert deaths == [(1, "CAMPO", "Latrocinio", 2), (2, "HOMICIDIO", "Morte violenta", 3)]
    by_header = [(r.row_no, r.municipio, r.tipo, r.quantidade) for r in
                 b.death_rows_by_header(cells).orderBy("row_no").collect()]
    assert by_header == [(1, "CAMPO (1 — 2)", "Latrocinio", 2), (2, None, "HOMICIDIO", 3)]


def test_numbers_beyond_any_count_are_skipped(spark):
    # Table cells made up for the test.
    rows = [(1, p, 1, r, c) for p in (1, 2) for r, c in enumerate([["Roubo", "Homicidio"], ["Roubo Alto", "9" * 23], ["Roubo Alto", "9" * 50], ["Roubo Alto", "7"]])]
    cells = spark.createDataFrame(rows, "doc_id long, page_no int, table_no int, row_no int, cells array<string>")
    pages = spark.createDataFrame([(1, 1, "u", "homicidio"), (1, 2, "u", "homicidio")], "doc_id long, page_no int, url string, text string")
    for extract in (b.state_totals, b.violent_death_rows, b.theft_rows_by_header, b.death_rows_by_header):
        assert [(r.row_no, r.quantidade) for r in extract(cells).collect()] == [(3, 7)]
    assert sorted((r.page_no, r.row_no, r.quantidade) for r in b.homicide_rows(cells, pages).collect()) == [(1, 3, 7), (2, 3, 7)]
