SELECT date, temp_max_c, temp_avg_c, temp_min_c, temp_avg_30d_c, temp_anomaly_c, temp_amplitude_c, precipitation_mm,
  precip_avg_30d_mm, precipitation_class, wind_speed_max_kmh, uv_index_max, uv_risk_level, daylight_hours, is_weekend
FROM facts
WHERE location_id = (SELECT location_id FROM facts GROUP BY location_id ORDER BY count(*) DESC, location_id LIMIT 1)
  AND date >= DATE '2024-12-31' - INTERVAL 90 DAY
