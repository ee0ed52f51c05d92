WITH m AS (
  SELECT 'hourly' AS source, max(_extracted_at) AS max_loaded_at FROM weather_hourly
  UNION ALL SELECT 'daily', max(_extracted_at) FROM weather_daily)
SELECT source, max_loaded_at, (epoch_us(TIMESTAMP '2025-01-03 00:00:00') - epoch_us(max_loaded_at)) / 3600000000.0 AS age_hours,
  CASE WHEN (epoch_us(TIMESTAMP '2025-01-03 00:00:00') - epoch_us(max_loaded_at)) / 3600000000.0 > 49 THEN 'error'
       WHEN (epoch_us(TIMESTAMP '2025-01-03 00:00:00') - epoch_us(max_loaded_at)) / 3600000000.0 > 25 THEN 'warn'
       ELSE 'pass' END AS status
FROM m
