SELECT city_name, state_code, region, count(*) AS total_alertas,
  count(*) FILTER (WHERE severity = 'critical') AS criticos,
  string_agg(DISTINCT alert_type, ', ' ORDER BY alert_type) AS tipos_detectados
FROM alerts WHERE date >= DATE '2024-12-31' - INTERVAL 30 DAY
GROUP BY city_name, state_code, region
ORDER BY total_alertas DESC, city_name NULLS FIRST, state_code NULLS FIRST, region NULLS FIRST LIMIT 15
