SELECT 'recentes' AS lista, date, location_id, city_name, state_name, region, alert_type, severity, temp_max_c,
  temp_min_c, temp_anomaly_c, precipitation_mm, wind_speed_max_kmh, uv_index_max
FROM alerts WHERE date >= DATE '2024-12-31' - INTERVAL 30 DAY
UNION ALL
SELECT 'criticos', date, location_id, city_name, state_name, region, alert_type, severity, temp_max_c,
  temp_min_c, temp_anomaly_c, precipitation_mm, wind_speed_max_kmh, uv_index_max
FROM alerts WHERE date >= DATE '2024-12-31' - INTERVAL 30 DAY AND severity = 'critical'
UNION ALL
SELECT 'cidade', date, location_id, city_name, state_name, region, alert_type, severity, temp_max_c,
  temp_min_c, temp_anomaly_c, precipitation_mm, wind_speed_max_kmh, uv_index_max
FROM alerts WHERE date >= DATE '2024-12-31' - INTERVAL 90 DAY
  AND location_id = (SELECT location_id FROM facts GROUP BY location_id ORDER BY count(*) DESC, location_id LIMIT 1)
