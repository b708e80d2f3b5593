WITH med AS (
  SELECT lake_id, month(month_end) AS mo, median(tp) AS tp, median(colour) AS colour, median(temp) AS temp,
         median(wind) AS wind, median(pptn) AS pptn, median(q) AS q
  FROM lake_monthly GROUP BY 1, 2),
i AS (
  SELECT l.lake_id, l.month_end, coalesce(l.tp, m.tp) AS tp, coalesce(l.colour, m.colour) AS colour,
         coalesce(l.temp, m.temp) AS temp, coalesce(l.wind, m.wind) AS wind, coalesce(l.pptn, m.pptn) AS pptn,
         coalesce(l.q, m.q) AS q
  FROM lake_monthly l LEFT JOIN med m ON m.lake_id = l.lake_id AND m.mo = month(l.month_end)),
st AS (
  SELECT lake_id, avg(tp) AS m_tp, stddev_pop(tp) AS s_tp, avg(colour) AS m_co, stddev_pop(colour) AS s_co,
         avg(temp) AS m_te, stddev_pop(temp) AS s_te, avg(wind) AS m_wi, stddev_pop(wind) AS s_wi,
         avg(pptn) AS m_pp, stddev_pop(pptn) AS s_pp, avg(q) AS m_q, stddev_pop(q) AS s_q
  FROM i GROUP BY lake_id)
SELECT i.lake_id, i.month_end,
  CASE WHEN i.tp IS NULL THEN NULL WHEN s_tp = 0 THEN 0.0 ELSE (i.tp - m_tp) / s_tp END AS tp_z,
  CASE WHEN i.colour IS NULL THEN NULL WHEN s_co = 0 THEN 0.0 ELSE (i.colour - m_co) / s_co END AS colour_z,
  CASE WHEN i.temp IS NULL THEN NULL WHEN s_te = 0 THEN 0.0 ELSE (i.temp - m_te) / s_te END AS temp_z,
  CASE WHEN i.wind IS NULL THEN NULL WHEN s_wi = 0 THEN 0.0 ELSE (i.wind - m_wi) / s_wi END AS wind_z,
  CASE WHEN i.pptn IS NULL THEN NULL WHEN s_pp = 0 THEN 0.0 ELSE (i.pptn - m_pp) / s_pp END AS pptn_z,
  CASE WHEN i.q IS NULL THEN NULL WHEN s_q = 0 THEN 0.0 ELSE (i.q - m_q) / s_q END AS q_z
FROM i JOIN st s ON s.lake_id = i.lake_id
