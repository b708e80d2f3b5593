SELECT lake_id, season_end, CASE WHEN temp > 11 THEN 'warm' ELSE 'cold' END AS temp_class,
       CASE WHEN month(season_end) BETWEEN 5 AND 10 THEN 1 ELSE 0 END AS growing
FROM lake_seasons
