SELECT a.station_id AS lake_id, a.sample_date, a.colour AS colour_main, b.colour AS colour_alt
FROM clean_samples a JOIN clean_samples b
  ON b.station_id = a.station_id AND b.sample_date = a.sample_date AND b.source = 'colour_alt'
WHERE a.source = 'chem' AND a.sample_date >= DATE '1999-01-01'
  AND a.colour IS NOT NULL AND b.colour IS NOT NULL
