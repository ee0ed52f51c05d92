"""Crime records of all sources, on bulletins, sheets and portal rows made up for the tests."""

import pytest

from cerrado.plans import bulletins, crime_records

HOST = "https://h.example/"


@pytest.fixture(scope="module")
def pages(spark):
    first = "FURTO\nALTO 3\nSão João 2"
    rows = [(1, 1, "boletim_marco_2022.pdf", first), (2, 1, "boletim_marco_2022_b.pdf", first), (3, 1, "anual_2022.pdf", first), (4, 1, "x.pdf", first),
            (1, 4, "boletim_marco_2022.pdf", "ALTO 1 2 3 4 5\r\nALTO  1 2 3 4 6 99\nSÃO JOÃO 1O O) ) 7 8\nSAO JOAO 1 1 1 1 1\nTOTAL 9 9 9 9 9"),
            (2, 5, "boletim_marco_2022_b.pdf", "Alto 5 5 5 5\nAlto 5 5 5 5 x\nALTO " + "9" * 20 + " 1 1 1 1"),
            (3, 4, "anual_2022.pdf", "ALTO 7 7 7 7 7"), (4, 4, "x.pdf", "ALTO 8 8 8 8 8"), (5, 4, "boletim_maio_2021.pdf", " ALTO\t10 11 12 13 14 "),
            (5, 3, "boletim_maio_2021.pdf", "ALTO 6 6 6 6 6")]
    return spark.createDataFrame([(d, p, HOST + u, t) for d, p, u, t in rows], "doc_id long, page_no int, url string, text string")


@pytest.fixture(scope="module")
def sheets(spark):
    return spark.createDataFrame([(1, 0, HOST + "a.xlsx", "2020", ["M", "T", "jan"]), (1, 1, HOST + "a.xlsx", "2020", ["Alto", "Ameaça", "4"])],
                                 "sheet_id long, row_no int, url string, link_text string, cells array<string>")


def test_the_newest_bulletin_counts(pages):
    found = {(r.municipio, r.ano): (r.quantidade, r.doc_id) for r in crime_records.homicide_history(pages).collect()}
    assert found == {("ALTO", 2017): (10, 5), **{("ALTO", 2018 + i): (n, 1) for i, n in enumerate([1, 2, 3, 4, 6])},
                     **{("SÃO JOÃO", 2018 + i): (n, 1) for i, n in enumerate([10, 0, 0, 7, 8])}}


def test_categories_are_replaced_one_by_one(spark, pages, sheets, tmp_path):
    records = crime_records.crime_records(pages, sheets)
    rows = records.collect()
    assert records.columns == crime_records.COLUMNS
    counts = {c: len([r for r in rows if r.categoria == c]) for c in crime_records.TABLES[:5]}
    assert counts == {"roubo": 0, "furto": bulletins.extract_bulletins(pages).count(), "mortes_violentas": 0, "homicidio": 11, "violencia_domestica": 1}
    sheet = next(r for r in rows if r.categoria == "violencia_domestica")
    assert tuple(sheet) == ("violencia_domestica", 2020, 1, None, "Alto", "Ameaça", 4, HOST + "a.xlsx")

    path = str(tmp_path)
    stored = crime_records.store_by_category(records, path)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, rows))
    crime_records.store_by_category(records.where("categoria = 'homicidio' AND ano = 2022"), path)
    left = spark.read.parquet(path).groupBy("categoria").count().collect()
    assert dict(map(tuple, left)) == {"furto": counts["furto"], "homicidio": 2, "violencia_domestica": 1}


def test_faulty_rows_are_set_aside(spark, tmp_path, caplog):
    rows = [("furto", 2020, "ALTO", 5), ("furto", None, "x" * 201, -1), ("furto", 2020, "ñ" * 200, 2**31), ("homicidio", 2020, None, None)]
    records = spark.createDataFrame([(c, a, None, None, m, "t", q, "f") for c, a, m, q in rows],
                                    "categoria string, ano int, mes int, semestre int, municipio string, tipo string, quantidade long, fonte string")
    portal = spark.createDataFrame([(1, 1, "furto", "Alto", "r" * 101, "p", 3, 2020, 1)],
                                   "page_id long, record_no int, tipo_ocorrencia string, municipio string, regiao string, periodo string, quantidade int, ano int, mes int")
    for _ in range(2):
        report = {r.tabela: tuple(r)[1:] for r in crime_records.validated_load(records, portal, str(tmp_path)).collect()}
    assert report == {"furto": (3, 1, 2, 1, 2, "success"), "homicidio": (1, 0, 0, 0, 0, "success"), "dados_seguranca": (1, 0, 0, 1, 1, "success"),
                      **{t: (0, 0, 0, 0, 0, "no_data") for t in ("roubo", "mortes_violentas", "violencia_domestica")}}
    assert "no data for table roubo" in caplog.text
    assert spark.read.parquet(f"{tmp_path}/accepted").count() == 2
    aside = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert sorted((r.tabela, r.faults) for r in aside) == [
        ("dados_seguranca", ["texto_longo"]), ("furto", ["quantidade_invalida"]), ("furto", ["sem_ano", "quantidade_invalida", "texto_longo"])]
