SELECT ano, mes, count(*) AS total_transacoes, CAST(sum(quantidade) AS BIGINT) AS unidades_vendidas,
  sum(valor_venda) AS receita
FROM {{sales_star}} GROUP BY ano, mes
