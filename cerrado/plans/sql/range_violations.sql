WITH stg_hourly AS (SELECT latitude, longitude, temperature_2m AS temperature_c, relative_humidity_2m AS relative_humidity_pct,
                           precipitation AS precipitation_mm, wind_direction_10m AS wind_direction_deg
                    FROM {{upsert_hourly}} WHERE "timestamp" IS NOT NULL AND location_id IS NOT NULL),
stg_daily AS (SELECT precipitation_sum AS precipitation_mm, uv_index_max
              FROM {{upsert_daily}} WHERE date IS NOT NULL AND location_id IS NOT NULL),
counts AS (
  SELECT 'raw_hourly' AS model, 'temperature_2m' AS column_name, count(*) FILTER (WHERE temperature_2m NOT BETWEEN -20 AND 55) AS failures FROM weather_hourly
  UNION ALL SELECT 'raw_hourly', 'relative_humidity_2m', count(*) FILTER (WHERE relative_humidity_2m NOT BETWEEN 0 AND 100) FROM weather_hourly
  UNION ALL SELECT 'raw_hourly', 'precipitation', count(*) FILTER (WHERE precipitation NOT BETWEEN 0 AND 200) FROM weather_hourly
  UNION ALL SELECT 'raw_hourly', 'wind_speed_10m', count(*) FILTER (WHERE wind_speed_10m NOT BETWEEN 0 AND 300) FROM weather_hourly
  UNION ALL SELECT 'raw_daily', 'temperature_2m_max', count(*) FILTER (WHERE temperature_2m_max NOT BETWEEN -20 AND 60) FROM weather_daily
  UNION ALL SELECT 'raw_daily', 'temperature_2m_min', count(*) FILTER (WHERE temperature_2m_min NOT BETWEEN -30 AND 55) FROM weather_daily
  UNION ALL SELECT 'raw_daily', 'precipitation_sum', count(*) FILTER (WHERE precipitation_sum NOT BETWEEN 0 AND 500) FROM weather_daily
  UNION ALL SELECT 'raw_daily', 'uv_index_max', count(*) FILTER (WHERE uv_index_max NOT BETWEEN 0 AND 20) FROM weather_daily
  UNION ALL SELECT 'stg_hourly', 'latitude', count(*) FILTER (WHERE latitude NOT BETWEEN -35 AND 5) FROM stg_hourly
  UNION ALL SELECT 'stg_hourly', 'longitude', count(*) FILTER (WHERE longitude NOT BETWEEN -75 AND -30) FROM stg_hourly
  UNION ALL SELECT 'stg_hourly', 'temperature_c', count(*) FILTER (WHERE temperature_c NOT BETWEEN -20 AND 55) FROM stg_hourly
  UNION ALL SELECT 'stg_hourly', 'relative_humidity_pct', count(*) FILTER (WHERE relative_humidity_pct NOT BETWEEN 0 AND 100) FROM stg_hourly
  UNION ALL SELECT 'stg_hourly', 'precipitation_mm', count(*) FILTER (WHERE precipitation_mm NOT BETWEEN 0 AND 200) FROM stg_hourly
  UNION ALL SELECT 'stg_hourly', 'wind_direction_deg', count(*) FILTER (WHERE wind_direction_deg NOT BETWEEN 0 AND 360) FROM stg_hourly
  UNION ALL SELECT 'stg_daily', 'precipitation_mm', count(*) FILTER (WHERE precipitation_mm NOT BETWEEN 0 AND 500) FROM stg_daily
  UNION ALL SELECT 'stg_daily', 'uv_index_max', count(*) FILTER (WHERE uv_index_max NOT BETWEEN 0 AND 20) FROM stg_daily
  UNION ALL SELECT 'facts', 'month', count(*) FILTER (WHERE month NOT BETWEEN 1 AND 12) FROM facts
  UNION ALL SELECT 'facts', 'temp_max_c', count(*) FILTER (WHERE temp_max_c NOT BETWEEN -20 AND 60) FROM facts
  UNION ALL SELECT 'facts', 'temp_min_c', count(*) FILTER (WHERE temp_min_c NOT BETWEEN -30 AND 55) FROM facts
  UNION ALL SELECT 'facts', 'temp_amplitude_c', count(*) FILTER (WHERE temp_amplitude_c NOT BETWEEN 0 AND 40) FROM facts
  UNION ALL SELECT 'facts', 'temp_anomaly_c', count(*) FILTER (WHERE temp_anomaly_c NOT BETWEEN -25 AND 25) FROM facts
  UNION ALL SELECT 'facts', 'precipitation_mm', count(*) FILTER (WHERE precipitation_mm NOT BETWEEN 0 AND 500) FROM facts
  UNION ALL SELECT 'facts', 'uv_index_max', count(*) FILTER (WHERE uv_index_max NOT BETWEEN 0 AND 20) FROM facts
  UNION ALL SELECT 'facts', 'daylight_hours', count(*) FILTER (WHERE daylight_hours NOT BETWEEN 10 AND 14) FROM facts)
SELECT model, column_name, failures FROM counts WHERE failures > 0
