-- The threshold with the best F1, ties to the highest threshold.
WITH s AS (SELECT DISTINCT * FROM scored_buckets WHERE prediction_prob IS NOT NULL),
t AS (
    SELECT model, resolution, prediction_prob AS threshold, count(*) FILTER (WHERE gt = 1) AS pos,
           count(*) FILTER (WHERE gt <> 1) AS neg
    FROM s GROUP BY ALL
),
c AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model, resolution) AS P
    FROM t WINDOW w AS (PARTITION BY model, resolution ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
curve AS (
    SELECT model, resolution, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
           CASE WHEN P > 0 THEN tp / P END AS recall, P
    FROM c
),
f AS (
    SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
    FROM curve WHERE recall IS NOT NULL
)
SELECT model, resolution, threshold, f1, precision, recall FROM f
QUALIFY row_number() OVER (PARTITION BY model, resolution ORDER BY f1 DESC, threshold DESC) = 1
