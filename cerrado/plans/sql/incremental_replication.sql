WITH target AS (
  SELECT id, location_id, "timestamp", latitude, longitude, elevation, timezone, temperature_2m, relative_humidity_2m,
    precipitation, wind_speed_10m, wind_direction_10m, surface_pressure, cloud_cover, visibility, weather_code,
    _extracted_at
  FROM weather_hourly WHERE _airbyte_extracted_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT * FROM target
UNION ALL
SELECT * FROM {{upsert_hourly}} s
WHERE (SELECT max(_extracted_at) FROM target) IS NULL OR s._extracted_at > (SELECT max(_extracted_at) FROM target)
