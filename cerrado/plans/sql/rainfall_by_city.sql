SELECT city_name, state_code, round(sum(precipitation_mm), 1) AS acumulado_90d_mm,
  CAST(sign(sum(precipitation_mm)) * ((2 * abs(CAST(sum(precipitation_mm) * 100 AS HUGEINT)) * 10 + count(precipitation_mm) * 100)
       // NULLIF(2 * count(precipitation_mm) * 100, 0)) AS DECIMAL(30,0)) * 0.1 AS media_diaria_mm,
  count(*) FILTER (WHERE precipitation_mm > 0) AS dias_com_chuva,
  count(*) FILTER (WHERE precipitation_class = 'heavy') AS dias_chuva_forte,
  count(*) FILTER (WHERE precipitation_class = 'extreme') AS dias_chuva_extrema,
  CAST(sign(sum(precip_anomaly_mm)) * ((2 * abs(CAST(sum(precip_anomaly_mm) * 100 AS HUGEINT)) * 100 + count(precip_anomaly_mm) * 100)
       // NULLIF(2 * count(precip_anomaly_mm) * 100, 0)) AS DECIMAL(30,0)) * 0.01 AS anomalia_media_mm
FROM facts WHERE region = 'Litoral' AND date >= DATE '2024-12-31' - INTERVAL 90 DAY GROUP BY city_name, state_code
