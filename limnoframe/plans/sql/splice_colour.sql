SELECT station_id AS lake_id, sample_date, colour, source FROM clean_samples
WHERE colour IS NOT NULL
  AND ((source = 'colour_alt' AND year(sample_date) BETWEEN 1999 AND 2012)
       OR (source = 'chem' AND year(sample_date) NOT BETWEEN 1999 AND 2012))
