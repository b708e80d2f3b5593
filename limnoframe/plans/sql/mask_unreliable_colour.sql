SELECT station_id, sample_date, CASE WHEN sample_date > DATE '1982-08-01' THEN colour END AS colour, tp, chla
FROM chem_rows
