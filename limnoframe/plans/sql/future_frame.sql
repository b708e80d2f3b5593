WITH s AS (SELECT lake_id, month_end AS ds FROM lake_monthly WHERE chla IS NOT NULL)
SELECT lake_id, ds, false AS is_future FROM s
UNION ALL
SELECT lake_id, CAST(last + CAST(i AS INTEGER) AS DATE) AS ds, true AS is_future
FROM (SELECT lake_id, max(ds) AS last FROM s GROUP BY lake_id) l, (SELECT unnest(range(1, 366)) AS i) r
