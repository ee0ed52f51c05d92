SELECT region AS regiao, count(DISTINCT location_id) AS cidades,
  CAST(sign(sum(temp_avg_c)) * ((2 * abs(CAST(sum(temp_avg_c) * 1000 AS HUGEINT)) * 10 + count(temp_avg_c) * 1000)
       // NULLIF(2 * count(temp_avg_c) * 1000, 0)) AS DECIMAL(30,0)) * 0.1 AS temp_media_c,
  CAST(sign(sum(precipitation_mm)) * ((2 * abs(CAST(sum(precipitation_mm) * 100 AS HUGEINT)) * 10 + count(precipitation_mm) * 100)
       // NULLIF(2 * count(precipitation_mm) * 100, 0)) AS DECIMAL(30,0)) * 0.1 AS precip_media_mm,
  CAST(sign(sum(temp_anomaly_c)) * ((2 * abs(CAST(sum(temp_anomaly_c) * 100 AS HUGEINT)) * 100 + count(temp_anomaly_c) * 100)
       // NULLIF(2 * count(temp_anomaly_c) * 100, 0)) AS DECIMAL(30,0)) * 0.01 AS anomalia_media_c
FROM facts WHERE date >= DATE '2024-12-31' - INTERVAL 30 DAY GROUP BY region
