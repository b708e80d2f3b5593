SELECT station_id, source, sample_date,
       CASE WHEN tp IS NULL THEN NULL WHEN tp < 20 THEN 'HG' WHEN tp < 39 THEN 'M' ELSE 'PB' END AS tp_status,
       CASE WHEN chla IS NULL THEN NULL WHEN chla < 10.5 THEN 'HG' WHEN chla < 20 THEN 'M' ELSE 'PB' END AS chla_status,
       CASE WHEN cyano_mm3_l IS NULL THEN NULL WHEN cyano_mm3_l < 1 THEN 'HG' WHEN cyano_mm3_l < 2 THEN 'M' ELSE 'PB' END AS cyano_status
FROM clean_samples WHERE source IN ('chem', 'cyano')
