WITH v AS (SELECT lake_id, season, tp FROM lake_seasons WHERE tp IS NOT NULL),
q AS (SELECT lake_id, season, count(*) AS n, quantile_cont(tp, 0.25) AS q1, quantile_cont(tp, 0.5) AS median,
             quantile_cont(tp, 0.75) AS q3 FROM v GROUP BY 1, 2)
SELECT q.lake_id, q.season, q.n, q.q1, q.median, q.q3,
       min(CASE WHEN v.tp >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.tp END) AS whisker_lo,
       max(CASE WHEN v.tp <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.tp END) AS whisker_hi,
       count(CASE WHEN v.tp < q.q1 - 1.5 * (q.q3 - q.q1) OR v.tp > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END) AS n_outliers
FROM q JOIN v ON v.lake_id = q.lake_id AND v.season = q.season
GROUP BY q.lake_id, q.season, q.n, q.q1, q.median, q.q3
