-- The raw text is read a second time, day first.
SELECT source, row_no, raw.transaction_date AS raw_date, report.transaction_date,
       try_strptime(split_part(raw.transaction_date, ' ', 1), ['%d/%m/%Y', '%d-%m-%Y'])::DATE AS likely_day,
       revenue
FROM assessed_reports report
JOIN stripped_feed_rows raw USING (source, row_no)
WHERE place = 1 AND broken_rule IS NULL
  AND loaded_at::DATE - likely_day BETWEEN 0 AND 7
  AND loaded_at::DATE - report.transaction_date::DATE NOT BETWEEN 0 AND 7
