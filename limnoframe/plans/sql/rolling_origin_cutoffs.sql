WITH s AS (SELECT lake_id, month_end AS ds FROM lake_monthly WHERE chla IS NOT NULL),
b AS (SELECT lake_id, min(ds) AS start, max(ds) AS "end" FROM s GROUP BY lake_id),
c AS (
  SELECT lake_id, CAST("end" - INTERVAL 180 DAY - INTERVAL (90 * k) DAY AS DATE) AS cutoff, start
  FROM b, (SELECT unnest(range(0, 400)) AS k) r),
v AS (SELECT * FROM c WHERE cutoff > CAST(start + INTERVAL 3650 DAY AS DATE))
SELECT v.lake_id, v.cutoff, count(*) FILTER (WHERE s.ds <= v.cutoff) AS n_train,
       count(*) FILTER (WHERE s.ds > v.cutoff AND s.ds <= CAST(v.cutoff + INTERVAL 180 DAY AS DATE)) AS n_test
FROM v JOIN s ON s.lake_id = v.lake_id
GROUP BY v.lake_id, v.cutoff
HAVING count(*) FILTER (WHERE s.ds > v.cutoff AND s.ds <= CAST(v.cutoff + INTERVAL 180 DAY AS DATE)) > 0
