WITH resolved AS (
  SELECT s.candidate_id, s.quantidade, s.valor_venda, p.sk_produto, c.sk_cliente, ch.sk_canal,
    CAST(s.data_venda - DATE '2021-01-01' + 1 AS INTEGER) AS sk_data
  FROM sale_candidates s
  JOIN {{product_scd2}} p ON p.id_produto = s.id_produto AND p.data_inicio <= s.data_venda
                           AND (p.data_fim IS NULL OR s.data_venda < p.data_fim)
  JOIN {{customer_dimension}} c ON c.id_cliente = s.id_cliente
  JOIN {{channel_scd3}} ch ON ch.id_canal = s.id_canal
  WHERE s.data_venda BETWEEN DATE '2021-01-01' AND DATE '2031-12-31'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sk_produto, sk_cliente, sk_canal, sk_data ORDER BY candidate_id) AS rn
  FROM resolved)
SELECT sk_produto, sk_cliente, sk_canal, sk_data, quantidade, valor_venda FROM ranked WHERE rn = 1
