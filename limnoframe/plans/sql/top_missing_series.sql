SELECT CAST(row_number() OVER (ORDER BY share_missing DESC, series_id) AS INTEGER) AS rank, series_id, share_missing
FROM (
  SELECT c.series_id, 1.0 - count(c.value) / (date_diff('day', min(c.day), max(c.day)) + 1) AS share_missing
  FROM clean_daily c JOIN series_info s ON s.series_id = c.series_id
  WHERE s.source = 'gauge' GROUP BY c.series_id) t
ORDER BY share_missing DESC, series_id LIMIT 20
