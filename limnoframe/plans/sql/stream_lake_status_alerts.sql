WITH s AS (
  SELECT station_id AS lake_id, sample_date, tp,
         CASE WHEN tp < 20 THEN 'HG' WHEN tp < 39 THEN 'M' ELSE 'PB' END AS status
  FROM chem_rows WHERE tp IS NOT NULL),
l AS (SELECT *, lag(status) OVER (PARTITION BY lake_id ORDER BY sample_date) AS prev_status FROM s)
SELECT lake_id, sample_date, prev_status, status, tp FROM l WHERE prev_status IS NOT NULL AND prev_status <> status
