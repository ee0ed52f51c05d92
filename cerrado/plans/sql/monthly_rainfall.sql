SELECT year_month, city_name, round(sum(precipitation_mm), 1) AS acumulado_mensal_mm,
  count(*) FILTER (WHERE precipitation_mm > 0) AS dias_com_chuva
FROM facts WHERE region = 'Litoral' GROUP BY year_month, city_name
