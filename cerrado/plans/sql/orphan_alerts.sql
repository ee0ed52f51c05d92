SELECT date, location_id, alert_type, severity FROM alerts a
WHERE NOT EXISTS (SELECT 1 FROM weather_sites s WHERE s.location_id = a.location_id)
