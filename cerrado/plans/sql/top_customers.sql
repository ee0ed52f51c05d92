SELECT nome_cliente AS cliente, cidade, estado, count(*) AS total_compras, sum(valor_venda) AS receita_total
FROM {{sales_star}} GROUP BY nome_cliente, cidade, estado
ORDER BY receita_total DESC, cliente NULLS FIRST, cidade NULLS FIRST, estado NULLS FIRST LIMIT 10
