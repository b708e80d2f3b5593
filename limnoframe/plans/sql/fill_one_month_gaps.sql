WITH per AS (SELECT station_id, CAST(last_day(day) AS DATE) AS month_end, avg(flux_kg_day) AS flux FROM river_flux GROUP BY 1, 2),
cal AS (
  SELECT station_id, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM (SELECT station_id, unnest(generate_series(CAST(date_trunc('month', min(day)) AS TIMESTAMP),
                                                  CAST(date_trunc('month', max(day)) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
        FROM river_flux GROUP BY station_id) g),
mo AS (
  SELECT c.station_id, c.month_end, p.flux,
         CASE WHEN month(c.month_end) >= 10 THEN year(c.month_end) + 1 WHEN month(c.month_end) <= 3 THEN year(c.month_end) END AS winter
  FROM cal c LEFT JOIN per p ON p.station_id = c.station_id AND p.month_end = c.month_end),
nb AS (
  SELECT *, lag(flux) OVER w AS pf, lag(winter) OVER w AS pw, lead(flux) OVER w AS nf, lead(winter) OVER w AS nw
  FROM mo WINDOW w AS (PARTITION BY station_id ORDER BY month_end))
SELECT station_id, month_end, flux,
       CASE WHEN winter IS NULL THEN flux
            ELSE coalesce(flux, CASE WHEN pw = winter THEN pf END, CASE WHEN nw = winter THEN nf END) END AS flux_filled
FROM nb
