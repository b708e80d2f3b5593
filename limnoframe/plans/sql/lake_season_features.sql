SELECT * FROM lake_seasons
