-- Five contiguous folds per resolution and class, larger blocks first.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY resolution, gt ORDER BY date, pump_index) - 1 AS p,
           count(*) OVER (PARTITION BY resolution, gt) AS n
    FROM feature_history
),
q AS (SELECT *, floor(n / 5) AS q, n - 5 * floor(n / 5) AS rr FROM r)
SELECT pump_index, resolution, timezone('UTC', date) AS date, gt,
       (CASE WHEN p < rr * (q + 1) THEN floor(p / (q + 1)) ELSE rr + floor((p - rr * (q + 1)) / q) END)::INTEGER AS fold
FROM q
