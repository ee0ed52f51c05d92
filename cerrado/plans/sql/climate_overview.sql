SELECT count(DISTINCT location_id) AS total_locais, count(DISTINCT date) AS total_dias,
  min(date) AS data_inicial, max(date) AS data_final,
  CAST(sign(sum(temp_avg_c)) * ((2 * abs(CAST(sum(temp_avg_c) * 1000 AS HUGEINT)) * 10 + count(temp_avg_c) * 1000)
       // NULLIF(2 * count(temp_avg_c) * 1000, 0)) AS DECIMAL(30,0)) * 0.1 AS temp_media_geral_c,
  CAST(sign(sum(precipitation_mm)) * ((2 * abs(CAST(sum(precipitation_mm) * 100 AS HUGEINT)) * 10 + count(precipitation_mm) * 100)
       // NULLIF(2 * count(precipitation_mm) * 100, 0)) AS DECIMAL(30,0)) * 0.1 AS precip_media_diaria_mm
FROM facts
