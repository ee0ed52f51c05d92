WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, "timestamp" ORDER BY _extracted_at DESC, id DESC) AS rn_last,
            row_number() OVER (PARTITION BY location_id, "timestamp" ORDER BY _extracted_at, id) AS rn_first
  FROM weather_hourly)
SELECT l.id, l.location_id, l."timestamp", f.latitude, f.longitude, f.elevation, f.timezone,
       l.temperature_2m, l.relative_humidity_2m, l.precipitation, l.wind_speed_10m, l.wind_direction_10m,
       l.surface_pressure, l.cloud_cover, l.visibility, l.weather_code, l._extracted_at
FROM ranked l JOIN ranked f ON l.location_id = f.location_id AND l."timestamp" = f."timestamp" AND f.rn_first = 1
WHERE l.rn_last = 1
