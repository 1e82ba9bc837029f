-- Balanced and ratio weights from training rows.
WITH c AS (SELECT resolution, gt, count(*) AS nc FROM feature_history WHERE date < TIMESTAMPTZ '2020-05-29 00:00:00+00' GROUP BY ALL),
w AS (
    SELECT *, sum(nc) OVER (PARTITION BY resolution) AS n,
           sum(CASE WHEN gt = 0 THEN nc END) OVER (PARTITION BY resolution) AS neg,
           sum(CASE WHEN gt = 1 THEN nc END) OVER (PARTITION BY resolution) AS pos
    FROM c
)
SELECT resolution, gt, n::BIGINT AS n, n / (2 * nc) AS balanced,
       CASE WHEN gt = 1 THEN CASE WHEN neg > 0 THEN neg / pos END ELSE 1.0 END AS ratio
FROM w
