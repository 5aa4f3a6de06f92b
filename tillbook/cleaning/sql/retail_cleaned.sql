SELECT * EXCLUDE (loaded_at, sale, place, price_imputed, category_unknown, broken_rule)
FROM assessed_reports
WHERE place = 1 AND broken_rule IS NULL
