SELECT year_month,
  CAST(sign(sum(temp_anomaly_c)) * ((2 * abs(CAST(sum(temp_anomaly_c) * 100 AS HUGEINT)) * 100 + count(temp_anomaly_c) * 100)
       // NULLIF(2 * count(temp_anomaly_c) * 100, 0)) AS DECIMAL(30,0)) * 0.01 AS anomalia_media,
  CAST(sign(sum(temp_avg_c)) * ((2 * abs(CAST(sum(temp_avg_c) * 1000 AS HUGEINT)) * 10 + count(temp_avg_c) * 1000)
       // NULLIF(2 * count(temp_avg_c) * 1000, 0)) AS DECIMAL(30,0)) * 0.1 AS temp_media,
  round(avg(temp_avg_30d_c), 1) AS baseline_30d
FROM facts
WHERE location_id = (SELECT location_id FROM facts GROUP BY location_id ORDER BY count(*) DESC, location_id LIMIT 1)
GROUP BY year_month
