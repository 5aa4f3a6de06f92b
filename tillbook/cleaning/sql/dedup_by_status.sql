SELECT * EXCLUDE (loaded_at, sale, place, successful) FROM sale_reports WHERE place = 1
