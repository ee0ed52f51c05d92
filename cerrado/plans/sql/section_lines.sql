WITH lines AS (
  SELECT doc_id, page_no, unnest(string_split(text, chr(10))) AS line,
         unnest(range(1, len(string_split(text, chr(10))) + 1)) AS line_no
  FROM bulletin_pages WHERE page_no = 1),
tagged AS (
  SELECT *, CASE WHEN contains(lower(line), 'furto') THEN 'furto' WHEN contains(lower(line), 'roubo') THEN 'roubo' END AS opener,
         trim(regexp_extract(line, '^((?:\pL| )+?) +(\d+)', 1)) AS name,
         regexp_extract(line, '^((?:\pL| )+?) +(\d+)', 2) AS digits
  FROM lines),
sections AS (
  SELECT *, last_value(opener IGNORE NULLS) OVER (PARTITION BY doc_id, page_no ORDER BY line_no
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
  FROM tagged)
SELECT doc_id, page_no, CAST(line_no AS INTEGER) AS line_no, section AS categoria, name AS municipio,
       CAST(digits AS BIGINT) AS quantidade
FROM sections
WHERE opener IS NULL AND section IS NOT NULL AND name <> '' AND digits <> ''
  AND upper(name) NOT IN ('TOTAL', 'SUBTOTAL', 'ESTADO', 'SC', 'SANTA CATARINA') AND CAST(digits AS BIGINT) > 0
