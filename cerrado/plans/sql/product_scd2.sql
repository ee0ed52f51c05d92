WITH first_insert AS (
  SELECT id_produto, effective_date AS fd, change_id AS fc
  FROM (SELECT *, row_number() OVER (PARTITION BY id_produto ORDER BY effective_date, change_id) AS rn
        FROM product_changes WHERE op = 'insert') WHERE rn = 1),
relevant AS (
  SELECT c.* FROM product_changes c JOIN first_insert f USING (id_produto)
  WHERE (c.effective_date = f.fd AND c.change_id = f.fc)
     OR (c.op <> 'insert' AND (c.effective_date > f.fd OR (c.effective_date = f.fd AND c.change_id > f.fc)))),
lagged AS (
  SELECT *, lag(nome) OVER w AS prev_nome, lag(categoria) OVER w AS prev_categoria, row_number() OVER w AS pos
  FROM relevant WINDOW w AS (PARTITION BY id_produto ORDER BY effective_date, change_id)),
opened AS (
  SELECT * FROM lagged
  WHERE pos = 1 OR nome IS DISTINCT FROM prev_nome OR categoria IS DISTINCT FROM prev_categoria)
SELECT row_number() OVER (ORDER BY effective_date, change_id) AS sk_produto, id_produto, nome, categoria,
  effective_date AS data_inicio,
  lead(effective_date) OVER (PARTITION BY id_produto ORDER BY effective_date, change_id) AS data_fim,
  lead(effective_date) OVER (PARTITION BY id_produto ORDER BY effective_date, change_id) IS NULL AS ativo
FROM opened
