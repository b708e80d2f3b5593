WITH pairs AS (
  SELECT * FROM (VALUES ('colour','chla'), ('colour','tp'), ('colour','toc'), ('colour','tdp'), ('chla','tp'),
                        ('chla','toc'), ('chla','tdp'), ('tp','toc'), ('tp','tdp'), ('toc','tdp')) v(a, b)),
long AS (
  SELECT c.station_id, p.a, p.b,
         CASE p.a WHEN 'colour' THEN c.colour WHEN 'chla' THEN c.chla WHEN 'tp' THEN c.tp WHEN 'toc' THEN c.toc ELSE c.tdp END AS x,
         CASE p.b WHEN 'colour' THEN c.colour WHEN 'chla' THEN c.chla WHEN 'tp' THEN c.tp WHEN 'toc' THEN c.toc ELSE c.tdp END AS y
  FROM chem_rows c, pairs p),
agg AS (
  SELECT station_id, a, b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
         regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
  FROM long GROUP BY 1, 2, 3)
SELECT station_id, a, b, n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sxx END AS slope
FROM agg
