WITH latest AS (SELECT location_id, max(_extracted_at) AS latest_extracted_at FROM weather_daily GROUP BY location_id),
aged AS (
  SELECT s.location_id, l.latest_extracted_at,
    epoch_us(TIMESTAMP '2025-01-03 00:00:00') - epoch_us(l.latest_extracted_at) AS age_us
  FROM (SELECT DISTINCT location_id FROM weather_sites) s LEFT JOIN latest l USING (location_id))
SELECT location_id, latest_extracted_at, age_us / 3600000000.0 AS age_hours,
  CASE WHEN latest_extracted_at IS NULL THEN 'never_loaded' WHEN age_us / 3600000000.0 > 25 THEN 'stale' END AS status
FROM aged WHERE latest_extracted_at IS NULL OR age_us / 3600000000.0 > 25
