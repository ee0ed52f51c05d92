SELECT response_id, location_id, requested_at, status_code,
  CASE WHEN error IS NOT NULL THEN error
       WHEN body IS NULL OR NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
       ELSE 'http_' || coalesce(CAST(status_code AS VARCHAR), '') END AS reason
FROM forecast_payloads
WHERE status_code IS NULL OR status_code <> 200 OR body IS NULL OR NOT coalesce(json_valid(body), false)
   OR json_type(body) <> 'OBJECT'
