SELECT lake_id, season_end,
       CASE WHEN season = 'spr' THEN 1 ELSE 0 END AS season_spr,
       CASE WHEN season = 'summ' THEN 1 ELSE 0 END AS season_summ,
       CASE WHEN season = 'wint' THEN 1 ELSE 0 END AS season_wint
FROM lake_seasons
