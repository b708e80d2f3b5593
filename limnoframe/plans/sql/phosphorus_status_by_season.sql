SELECT s.lake_id, s.season_end, s.season, s.tp,
       CASE WHEN s.tp < 20 THEN 'HG' WHEN s.tp < 39 THEN 'M' ELSE 'PB' END AS status,
       s.prev_pptn, w.winter_pptn
FROM (SELECT *, lag(pptn) OVER (PARTITION BY lake_id ORDER BY season_end) AS prev_pptn FROM lake_seasons) s
LEFT JOIN lake_winter w ON w.lake_id = s.lake_id AND w.year = year(s.season_end)
WHERE s.tp IS NOT NULL
