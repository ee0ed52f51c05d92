WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_id, date ORDER BY _extracted_at DESC, id DESC) AS rn_last,
            row_number() OVER (PARTITION BY location_id, date ORDER BY _extracted_at, id) AS rn_first
  FROM weather_daily)
SELECT l.id, l.location_id, l.date, f.latitude, f.longitude, l.temperature_2m_max, l.temperature_2m_min,
       l.precipitation_sum, l.rain_sum, l.wind_speed_10m_max, l.sunrise, l.sunset, l.uv_index_max, l._extracted_at
FROM ranked l JOIN ranked f ON l.location_id = f.location_id AND l.date = f.date AND f.rn_first = 1
WHERE l.rn_last = 1
