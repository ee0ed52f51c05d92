SELECT nome_produto AS produto, categoria, CAST(sum(quantidade) AS BIGINT) AS total_unidades,
  sum(valor_venda) AS receita_total,
  CAST(sign(sum(valor_venda)) * ((2 * abs(CAST(sum(valor_venda) * 100 AS HUGEINT)) * 100 + count(valor_venda) * 100)
       // NULLIF(2 * count(valor_venda) * 100, 0)) AS DECIMAL(30,0)) * 0.01 AS ticket_medio
FROM {{sales_star}} WHERE ativo GROUP BY nome_produto, categoria
