WITH s AS (
  SELECT lake_id, month_end, month(month_end) AS mo,
         CASE WHEN tp IS NULL THEN NULL WHEN tp < 20 THEN 'HG' WHEN tp < 39 THEN 'M' ELSE 'PB' END AS status
  FROM lake_monthly),
c AS (SELECT lake_id, mo, status, count(*) AS n FROM s WHERE status IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT lake_id, mo, status AS mode FROM (
        SELECT *, row_number() OVER (PARTITION BY lake_id, mo ORDER BY n DESC, status) AS rn FROM c) t WHERE rn = 1)
SELECT s.lake_id, s.month_end, s.status, coalesce(s.status, m.mode) AS status_filled
FROM s LEFT JOIN m ON m.lake_id = s.lake_id AND m.mo = s.mo
