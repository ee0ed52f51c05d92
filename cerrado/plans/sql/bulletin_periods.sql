WITH docs AS (SELECT doc_id, min(url) AS url FROM bulletin_pages GROUP BY doc_id),
f AS (SELECT doc_id, url, lower(string_split(url, '/')[-1]) AS f FROM docs)
SELECT doc_id, url,
  CASE WHEN regexp_matches(f, '\d{2}\.\d{2}_') THEN 2000 + CAST(regexp_extract(f, '(\d{2})\.\d{2}_', 1) AS INTEGER)
       WHEN regexp_matches(f, '20\d{2}') THEN CAST(regexp_extract(f, '(20\d{2})', 1) AS INTEGER) END AS ano,
  CASE WHEN contains(f, 'janeiro') THEN 1 WHEN contains(f, 'fevereiro') THEN 2 WHEN contains(f, 'março') THEN 3
       WHEN contains(f, 'marco') THEN 3 WHEN contains(f, 'abril') THEN 4 WHEN contains(f, 'maio') THEN 5
       WHEN contains(f, 'junho') THEN 6 WHEN contains(f, 'julho') THEN 7 WHEN contains(f, 'agosto') THEN 8
       WHEN contains(f, 'setembro') THEN 9 WHEN contains(f, 'outubro') THEN 10 WHEN contains(f, 'novembro') THEN 11
       WHEN contains(f, 'dezembro') THEN 12
       WHEN contains(f, 'jan') THEN 1 WHEN contains(f, 'fev') THEN 2 WHEN contains(f, 'mar') THEN 3
       WHEN contains(f, 'abr') THEN 4 WHEN contains(f, 'mai') THEN 5 WHEN contains(f, 'jun') THEN 6
       WHEN contains(f, 'jul') THEN 7 WHEN contains(f, 'ago') THEN 8 WHEN contains(f, 'set') THEN 9
       WHEN contains(f, 'out') THEN 10 WHEN contains(f, 'nov') THEN 11 WHEN contains(f, 'dez') THEN 12
       WHEN regexp_matches(f, '[-_]\d{2}[-_.]')
            AND CAST(regexp_extract(f, '[-_](\d{2})[-_.]', 1) AS INTEGER) BETWEEN 1 AND 12
       THEN CAST(regexp_extract(f, '[-_](\d{2})[-_.]', 1) AS INTEGER) END AS mes
FROM f
