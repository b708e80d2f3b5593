-- Shared clean tables, written independently of the DataFrame code:
-- latest deliveries, station series, clean samples, the daily lake panel
-- and gap-free monthly and seasonal lake tables.
clean_daily AS (
  SELECT series_id, station_id, variable, day, value, flag, loaded_at FROM (
    SELECT d.series_id, d.station_id, lower(trim(d.variable)) AS variable,
           CAST(d.day AS DATE) AS day,
           CASE WHEN isnan(d.value) OR d.value = -9999 THEN NULL
                WHEN lower(trim(s.unit)) = 'k' THEN d.value - 273.15
                ELSE d.value END AS value,
           d.flag, d.loaded_at,
           row_number() OVER (PARTITION BY d.series_id, d.day ORDER BY d.loaded_at DESC) AS rn
    FROM daily_values d LEFT JOIN series_info s ON s.series_id = d.series_id) t
  WHERE rn = 1),
station_series AS (
  SELECT station_id, variable, day, avg(value) AS value, count(value) AS n_series
  FROM clean_daily GROUP BY station_id, variable, day),
samples_dated AS (
  SELECT *, CASE
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(t, '%d/%m/%Y') AS DATE)
    END AS d
  FROM (SELECT *, regexp_replace(trim(sample_date), '\s+00:00:00$', '') AS t FROM lake_samples) p),
clean_samples AS (
  SELECT station_id, source, sample_date, colour, chla, tp, ss_min, ss, toc, tdp, cyano_mm3_l, loaded_at
  FROM (
    SELECT station_id, source, d AS sample_date,
           CASE WHEN isnan(colour) THEN NULL ELSE colour END AS colour,
           CASE WHEN isnan(chla) THEN NULL ELSE chla END AS chla,
           CASE WHEN isnan(tp) THEN NULL ELSE tp END AS tp,
           CASE WHEN isnan(ss_min) THEN NULL ELSE ss_min END AS ss_min,
           CASE WHEN isnan(ss) OR ss > 25 THEN NULL ELSE ss END AS ss,
           CASE WHEN isnan(toc) THEN NULL ELSE toc END AS toc,
           CASE WHEN isnan(tdp) THEN NULL ELSE tdp END AS tdp,
           CASE WHEN isnan(cyano_biovol) THEN NULL ELSE cyano_biovol / 1000.0 END AS cyano_mm3_l,
           loaded_at,
           row_number() OVER (PARTITION BY station_id, source, d
                              ORDER BY loaded_at DESC, colour DESC NULLS LAST, chla DESC NULLS LAST,
                                       tp DESC NULLS LAST, ss_min DESC NULLS LAST, ss DESC NULLS LAST,
                                       toc DESC NULLS LAST, tdp DESC NULLS LAST) AS rn
    FROM samples_dated WHERE d IS NOT NULL) c
  WHERE rn = 1),
chem_rows AS (SELECT * FROM clean_samples WHERE source = 'chem'),
lake_links AS (
  SELECT station_id, kind, lake_id FROM monitoring_stations
  WHERE kind IN ('met', 'river') AND lake_id IS NOT NULL),
pooled AS (
  SELECT l.lake_id, s.day,
         avg(CASE WHEN l.kind = 'met' AND s.variable = 'pptn'
                  THEN CASE WHEN s.value < 0 THEN 0.0 ELSE s.value END END) AS pptn,
         avg(CASE WHEN l.kind = 'met' AND s.variable = 'temp' THEN s.value END) AS temp,
         avg(CASE WHEN l.kind = 'met' AND s.variable = 'wind' THEN s.value END) AS wind,
         avg(CASE WHEN l.kind = 'met' AND s.variable = 'pet' THEN s.value END) AS pet,
         avg(CASE WHEN l.kind = 'river' AND s.variable = 'q' THEN s.value END) AS q,
         avg(CASE WHEN l.kind = 'river' AND s.variable = 'tp' THEN s.value END) AS river_tp
  FROM station_series s JOIN lake_links l ON l.station_id = s.station_id
  GROUP BY l.lake_id, s.day),
panel AS (
  SELECT p.lake_id, p.day, p.pptn, p.temp, p.wind, p.pet, p.q, p.river_tp,
         c.tp, c.chla, c.colour, y.cyano_mm3_l
  FROM pooled p
  LEFT JOIN clean_samples c ON c.station_id = p.lake_id AND c.sample_date = p.day AND c.source = 'chem'
  LEFT JOIN clean_samples y ON y.station_id = p.lake_id AND y.sample_date = p.day AND y.source = 'cyano'
  WHERE p.pptn IS NOT NULL),
lake_bounds AS (
  SELECT station_id AS lake_id, min(sample_date) AS d0, max(sample_date) AS d1
  FROM chem_rows GROUP BY station_id),
month_cal AS (
  SELECT lake_id, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM (SELECT lake_id, unnest(generate_series(CAST(date_trunc('month', d0) AS TIMESTAMP),
                                               CAST(date_trunc('month', d1) AS TIMESTAMP),
                                               INTERVAL 1 MONTH)) AS m FROM lake_bounds) g),
sample_month AS (
  SELECT station_id AS lake_id, CAST(last_day(sample_date) AS DATE) AS month_end,
         avg(CASE WHEN source = 'chem' THEN chla END) AS chla,
         avg(CASE WHEN source = 'chem' THEN tp END) AS tp,
         avg(CASE WHEN source = 'chem' THEN colour END) AS colour,
         avg(CASE WHEN source = 'cyano' THEN cyano_mm3_l END) AS cyano_mm3_l,
         count(CASE WHEN source = 'chem' THEN 1 END) AS n_samples
  FROM clean_samples WHERE source IN ('chem', 'cyano') GROUP BY 1, 2),
weather_month AS (
  SELECT lake_id, CAST(last_day(day) AS DATE) AS month_end, avg(temp) AS temp, avg(wind) AS wind,
         sum(pptn) AS pptn, avg(q) AS q
  FROM panel GROUP BY 1, 2),
lake_monthly AS (
  SELECT m.lake_id, m.month_end, s.chla, s.tp, s.colour, s.cyano_mm3_l, w.temp, w.wind, w.pptn, w.q,
         CAST(coalesce(s.n_samples, 0) AS BIGINT) AS n_samples
  FROM month_cal m
  LEFT JOIN sample_month s ON s.lake_id = m.lake_id AND s.month_end = m.month_end
  LEFT JOIN weather_month w ON w.lake_id = m.lake_id AND w.month_end = m.month_end),
season_cal AS (
  SELECT lake_id, CAST(last_day(CAST(m AS DATE)) AS DATE) AS season_end
  FROM (SELECT lake_id, unnest(generate_series(
          CAST(date_trunc('month', d0 + to_months(CAST((13 - month(d0)) % 3 AS INTEGER))) AS TIMESTAMP),
          CAST(date_trunc('month', d1 + to_months(CAST((13 - month(d1)) % 3 AS INTEGER))) AS TIMESTAMP),
          INTERVAL 3 MONTH)) AS m FROM lake_bounds) g),
sample_season AS (
  SELECT station_id AS lake_id,
         CAST(last_day(sample_date + to_months(CAST((13 - month(sample_date)) % 3 AS INTEGER))) AS DATE) AS season_end,
         avg(CASE WHEN source = 'chem' THEN chla END) AS chla,
         avg(CASE WHEN source = 'chem' THEN tp END) AS tp,
         avg(CASE WHEN source = 'chem' THEN colour END) AS colour,
         avg(CASE WHEN source = 'cyano' THEN cyano_mm3_l END) AS cyano_mm3_l,
         count(CASE WHEN source = 'chem' THEN 1 END) AS n_samples
  FROM clean_samples WHERE source IN ('chem', 'cyano') GROUP BY 1, 2),
weather_season AS (
  SELECT lake_id, CAST(last_day(day + to_months(CAST((13 - month(day)) % 3 AS INTEGER))) AS DATE) AS season_end,
         avg(temp) AS temp, avg(wind) AS wind, sum(pptn) AS pptn, avg(q) AS q
  FROM panel GROUP BY 1, 2),
lake_seasons AS (
  SELECT c.lake_id, c.season_end,
         CASE month(c.season_end) WHEN 1 THEN 'wint' WHEN 4 THEN 'spr' WHEN 7 THEN 'summ' ELSE 'aut' END AS season,
         s.chla, s.tp, s.colour, s.cyano_mm3_l, w.temp, w.wind, w.pptn, w.q,
         CAST(coalesce(s.n_samples, 0) AS BIGINT) AS n_samples
  FROM season_cal c
  LEFT JOIN sample_season s ON s.lake_id = c.lake_id AND s.season_end = c.season_end
  LEFT JOIN weather_season w ON w.lake_id = c.lake_id AND w.season_end = c.season_end),
lake_first_weather AS (SELECT lake_id, min(day) AS first_day, max(day) AS last_day FROM panel GROUP BY lake_id),
lake_winter AS (
  SELECT y.lake_id, y.yr AS year,
         CASE WHEN f.first_day <= make_date(y.yr - 1, 11, 1) THEN sum(p.pptn) END AS winter_pptn
  FROM (SELECT lake_id, unnest(generate_series(year(first_day) + 1, year(last_day) + CASE WHEN month(last_day) >= 11 THEN 1 ELSE 0 END)) AS yr
        FROM lake_first_weather) y
  JOIN lake_first_weather f ON f.lake_id = y.lake_id
  LEFT JOIN panel p ON p.lake_id = y.lake_id
       AND p.day BETWEEN make_date(y.yr - 1, 11, 1) AND make_date(y.yr, 4, 30)
  GROUP BY y.lake_id, y.yr, f.first_day),
rivers AS (SELECT station_id FROM monitoring_stations WHERE kind = 'river'),
river_q AS (SELECT s.station_id, s.day, s.value AS q FROM station_series s JOIN rivers USING (station_id) WHERE s.variable = 'q'),
river_tp AS (SELECT s.station_id, s.day, s.value AS tp FROM station_series s JOIN rivers USING (station_id) WHERE s.variable = 'tp'),
river_days AS (SELECT q.station_id, q.day, q.q, tp.tp FROM river_q q LEFT JOIN river_tp tp ON tp.station_id = q.station_id AND tp.day = q.day),
river_known AS (
  SELECT *,
    last_value(CASE WHEN tp IS NOT NULL THEN day END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
    last_value(tp IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    first_value(CASE WHEN tp IS NOT NULL THEN day END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd,
    first_value(tp IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM river_days),
river_filled AS (
  SELECT station_id, day, q,
    CASE WHEN tp IS NOT NULL THEN tp
         WHEN pd IS NULL OR date_diff('day', pd, day) > 31 THEN NULL
         WHEN nd IS NULL THEN pv
         ELSE pv + (nv - pv) * date_diff('day', pd, day) / date_diff('day', pd, nd) END AS tp_interp
  FROM river_known),
river_flux AS (
  SELECT station_id, day, q, tp_interp, q * tp_interp * 0.0864 AS flux_kg_day,
         CASE WHEN q IS NULL OR q = 0 THEN NULL ELSE 1.0 / q END AS inv_q
  FROM river_filled)
