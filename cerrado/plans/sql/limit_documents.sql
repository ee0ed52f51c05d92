SELECT ano, url, rank FROM (
  SELECT ano, url, CAST(row_number() OVER (PARTITION BY ano ORDER BY first_page_id, url) AS INTEGER) AS rank
  FROM {{bulletin_links}}) WHERE rank <= 3
