WITH med AS (
  SELECT lake_id, month(month_end) AS mo, median(tp) AS tp, median(colour) AS colour, median(temp) AS temp,
         median(wind) AS wind, median(pptn) AS pptn, median(q) AS q
  FROM lake_monthly GROUP BY 1, 2)
SELECT l.lake_id, l.month_end, l.chla, coalesce(l.tp, m.tp) AS tp, coalesce(l.colour, m.colour) AS colour,
       coalesce(l.temp, m.temp) AS temp, coalesce(l.wind, m.wind) AS wind, coalesce(l.pptn, m.pptn) AS pptn,
       coalesce(l.q, m.q) AS q
FROM lake_monthly l LEFT JOIN med m ON m.lake_id = l.lake_id AND m.mo = month(l.month_end)
