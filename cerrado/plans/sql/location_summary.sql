SELECT city_name, state_name, region,
  CAST(sign(sum(temp_max_c)) * ((2 * abs(CAST(sum(temp_max_c) * 100 AS HUGEINT)) * 10 + count(temp_max_c) * 100)
       // NULLIF(2 * count(temp_max_c) * 100, 0)) AS DECIMAL(30,0)) * 0.1 AS media_maxima,
  CAST(sign(sum(temp_min_c)) * ((2 * abs(CAST(sum(temp_min_c) * 100 AS HUGEINT)) * 10 + count(temp_min_c) * 100)
       // NULLIF(2 * count(temp_min_c) * 100, 0)) AS DECIMAL(30,0)) * 0.1 AS media_minima,
  CAST(sign(sum(temp_avg_c)) * ((2 * abs(CAST(sum(temp_avg_c) * 1000 AS HUGEINT)) * 10 + count(temp_avg_c) * 1000)
       // NULLIF(2 * count(temp_avg_c) * 1000, 0)) AS DECIMAL(30,0)) * 0.1 AS media_temperatura,
  round(max(temp_max_c), 1) AS recorde_max, round(min(temp_min_c), 1) AS recorde_min,
  CAST(sign(sum(temp_anomaly_c)) * ((2 * abs(CAST(sum(temp_anomaly_c) * 100 AS HUGEINT)) * 100 + count(temp_anomaly_c) * 100)
       // NULLIF(2 * count(temp_anomaly_c) * 100, 0)) AS DECIMAL(30,0)) * 0.01 AS anomalia_media,
  round(avg(daylight_hours), 1) AS horas_luz_media
FROM facts
WHERE location_id = (SELECT location_id FROM facts GROUP BY location_id ORDER BY count(*) DESC, location_id LIMIT 1)
  AND date >= DATE '2024-12-31' - INTERVAL 90 DAY
GROUP BY city_name, state_name, region
