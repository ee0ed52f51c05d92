WITH stg_hourly AS (SELECT location_id, "timestamp" AS observed_at, latitude, longitude, _extracted_at
                    FROM {{upsert_hourly}} WHERE "timestamp" IS NOT NULL AND location_id IS NOT NULL),
stg_daily AS (SELECT location_id, date FROM {{upsert_daily}} WHERE date IS NOT NULL AND location_id IS NOT NULL),
counts AS (
  SELECT 'raw_hourly' AS model, 'location_id' AS column_name, count(*) FILTER (WHERE location_id IS NULL) AS failures FROM weather_hourly
  UNION ALL SELECT 'raw_hourly', 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM weather_hourly
  UNION ALL SELECT 'raw_hourly', '_extracted_at', count(*) FILTER (WHERE _extracted_at IS NULL) FROM weather_hourly
  UNION ALL SELECT 'raw_daily', 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM weather_daily
  UNION ALL SELECT 'raw_daily', 'date', count(*) FILTER (WHERE date IS NULL) FROM weather_daily
  UNION ALL SELECT 'raw_daily', '_extracted_at', count(*) FILTER (WHERE _extracted_at IS NULL) FROM weather_daily
  UNION ALL SELECT 'stg_hourly', 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM stg_hourly
  UNION ALL SELECT 'stg_hourly', 'observed_at', count(*) FILTER (WHERE observed_at IS NULL) FROM stg_hourly
  UNION ALL SELECT 'stg_hourly', 'latitude', count(*) FILTER (WHERE latitude IS NULL) FROM stg_hourly
  UNION ALL SELECT 'stg_hourly', 'longitude', count(*) FILTER (WHERE longitude IS NULL) FROM stg_hourly
  UNION ALL SELECT 'stg_hourly', '_extracted_at', count(*) FILTER (WHERE _extracted_at IS NULL) FROM stg_hourly
  UNION ALL SELECT 'stg_daily', 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM stg_daily
  UNION ALL SELECT 'stg_daily', 'date', count(*) FILTER (WHERE date IS NULL) FROM stg_daily
  UNION ALL SELECT 'facts', 'date', count(*) FILTER (WHERE date IS NULL) FROM facts
  UNION ALL SELECT 'facts', 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM facts
  UNION ALL SELECT 'facts', 'city_name', count(*) FILTER (WHERE city_name IS NULL) FROM facts
  UNION ALL SELECT 'facts', 'year', count(*) FILTER (WHERE year IS NULL) FROM facts
  UNION ALL SELECT 'facts', 'temp_max_c', count(*) FILTER (WHERE temp_max_c IS NULL) FROM facts
  UNION ALL SELECT 'facts', 'precipitation_class', count(*) FILTER (WHERE precipitation_class IS NULL) FROM facts
  UNION ALL SELECT 'alerts', 'date', count(*) FILTER (WHERE date IS NULL) FROM alerts
  UNION ALL SELECT 'alerts', 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM alerts
  UNION ALL SELECT 'alerts', 'alert_type', count(*) FILTER (WHERE alert_type IS NULL) FROM alerts
  UNION ALL SELECT 'alerts', 'severity', count(*) FILTER (WHERE severity IS NULL) FROM alerts)
SELECT model, column_name, failures FROM counts WHERE failures > 0
