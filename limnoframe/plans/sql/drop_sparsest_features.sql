WITH nulls AS (
  SELECT lake_id, 'tp' AS feature, count(*) - count(tp) AS n_null FROM lake_monthly GROUP BY lake_id UNION ALL
  SELECT lake_id, 'colour', count(*) - count(colour) FROM lake_monthly GROUP BY lake_id UNION ALL
  SELECT lake_id, 'cyano_mm3_l', count(*) - count(cyano_mm3_l) FROM lake_monthly GROUP BY lake_id UNION ALL
  SELECT lake_id, 'temp', count(*) - count(temp) FROM lake_monthly GROUP BY lake_id UNION ALL
  SELECT lake_id, 'wind', count(*) - count(wind) FROM lake_monthly GROUP BY lake_id UNION ALL
  SELECT lake_id, 'pptn', count(*) - count(pptn) FROM lake_monthly GROUP BY lake_id UNION ALL
  SELECT lake_id, 'q', count(*) - count(q) FROM lake_monthly GROUP BY lake_id),
r AS (SELECT *, row_number() OVER (PARTITION BY lake_id ORDER BY n_null DESC, feature) AS rn FROM nulls),
d AS (SELECT lake_id, list(feature ORDER BY rn) AS dropped FROM r WHERE rn <= 2 GROUP BY lake_id)
SELECT d.lake_id, d.dropped,
  count(CASE WHEN l.chla IS NOT NULL
   AND (l.tp IS NOT NULL OR list_contains(d.dropped, 'tp'))
   AND (l.colour IS NOT NULL OR list_contains(d.dropped, 'colour'))
   AND (l.cyano_mm3_l IS NOT NULL OR list_contains(d.dropped, 'cyano_mm3_l'))
   AND (l.temp IS NOT NULL OR list_contains(d.dropped, 'temp'))
   AND (l.wind IS NOT NULL OR list_contains(d.dropped, 'wind'))
   AND (l.pptn IS NOT NULL OR list_contains(d.dropped, 'pptn'))
   AND (l.q IS NOT NULL OR list_contains(d.dropped, 'q')) THEN 1 END) AS n_complete
FROM d JOIN lake_monthly l ON l.lake_id = d.lake_id
GROUP BY d.lake_id, d.dropped
