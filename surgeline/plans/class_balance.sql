-- Class counts and shares per resolution and overall.
WITH p AS (SELECT resolution, gt, count(*) AS n FROM feature_history GROUP BY ALL),
a AS (SELECT 'all' AS resolution, gt, sum(n) AS n FROM p GROUP BY gt),
u AS (SELECT * FROM p UNION ALL SELECT * FROM a)
SELECT resolution, gt, n::BIGINT AS n, n / sum(n) OVER (PARTITION BY resolution) AS share FROM u
