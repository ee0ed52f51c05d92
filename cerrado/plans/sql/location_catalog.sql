SELECT DISTINCT location_id AS cidade, city_name, state_code, region FROM facts
