SELECT location_id, date, temp_min_c, temp_max_c FROM facts WHERE temp_min_c > temp_max_c
