from cerrado.plans.spreadsheets import unpivot_months


def test_unpivot_with_sub_header_and_column_names(spark):
    # Sheet cells made up for the test.
    rows = [(1, 0, ["Município", "Tipo", "Col A", "Col B", "Total março"]),
            (1, 1, [None, "", " Janeiro", "FEV", "x"]),
            (1, 2, [" Alto ", "Ameaça", "3", "0", "2.9"]),
            (1, 3, ["Baixo", " Lesão", "—", "1.5", ""]),
            (1, 4, ["NaN", "Lesão", "8", "8", "8"]), (1, 5, []), (1, 6, None), (1, 7, ["Fonte: portal"]),
            (2, 0, ["Município", "Tipo", "abril 2024", "jan/20", "total"]),
            (2, 1, ["Alto", "Ameaça", " 4 ", "5", "6", "7"]),
            (2, 2, ["Alto", None, "-4", "1e3", "9" * 30, "n/d"])]
    links = {1: ("https://h.example/2023/a.xlsx", "Dados 1º semestre"), 2: ("https://h.example/b.xlsx", None)}
    sheets = spark.createDataFrame([(s, r, *links[s], c) for s, r, c in rows], "sheet_id long, row_no int, url string, link_text string, cells array<string>")
    got = sorted(((r.sheet_id, r.municipio, r.tipo, r.mes, r.quantidade, r.ano, r.semestre) for r in unpivot_months(sheets).collect()), key=repr)
    assert got == sorted([(1, "Alto", "Ameaça", 1, 3, 2023, 1), (1, "Alto", "Ameaça", 3, 2, 2023, 1), (1, "Baixo", "Lesão", 2, 1, 2023, 1),
                          (2, "Alto", "Ameaça", 4, 4, 2025, None), (2, "Alto", "Ameaça", 1, 5, 2025, None),
                          (2, "Alto", "Ameaça", None, 6, 2025, None), (2, "Alto", "Ameaça", None, 7, 2025, None)], key=repr)
