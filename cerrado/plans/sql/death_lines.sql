WITH lines AS (
  SELECT doc_id, page_no, unnest(string_split(text, chr(10))) AS line,
         unnest(range(1, len(string_split(text, chr(10))) + 1)) AS line_no
  FROM bulletin_pages WHERE page_no = 2),
rec AS (
  SELECT doc_id, page_no, line_no, trim(regexp_extract(line, '^((?:\pL| )+?) +(\d+)', 1)) AS name,
         regexp_extract(line, '^((?:\pL| )+?) +(\d+)', 2) AS digits
  FROM lines),
kept AS (
  SELECT *, (contains(upper(name), 'HOMICID') OR contains(upper(name), 'FEMINIC') OR contains(upper(name), 'LATROC')
             OR contains(upper(name), 'LESÃO') OR contains(upper(name), 'CONFRONTO')) AS is_kind
  FROM rec
  WHERE name <> '' AND digits <> '' AND CAST(digits AS BIGINT) > 0
    AND upper(name) NOT IN ('TOTAL', 'SUBTOTAL', 'ESTADO', 'SC', 'CVLI'))
SELECT doc_id, page_no, CAST(line_no AS INTEGER) AS line_no, CASE WHEN NOT is_kind THEN name END AS municipio,
       CASE WHEN is_kind THEN name END AS tipo, CAST(digits AS BIGINT) AS quantidade
FROM kept
