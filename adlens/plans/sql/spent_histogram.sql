-- Fifty equal-width bins of spend from min to max, last bin closed, empty bins included.
WITH v AS (SELECT Spent AS v FROM ad_performance WHERE Spent IS NOT NULL AND NOT isnan(Spent)),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n, (max(v) - min(v)) / 50.0 AS w FROM v),
c AS (SELECT (CASE WHEN s.w > 0 THEN least(floor((v - s.lo) / s.w), 49) ELSE 0 END)::INTEGER AS bin, count(*) AS rows
      FROM v, s GROUP BY 1),
g AS (SELECT range::INTEGER AS bin FROM range(50))
SELECT g.bin,
       CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + g.bin * s.w END AS lo,
       CASE WHEN s.hi = s.lo THEN s.hi ELSE s.lo + (g.bin + 1) * s.w END AS hi,
       coalesce(c.rows, 0) AS rows,
       CASE WHEN s.hi <> s.lo THEN coalesce(c.rows, 0) / (s.n * s.w) END AS density
FROM g CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
WHERE s.n > 0 AND (s.hi > s.lo OR g.bin = 0)
