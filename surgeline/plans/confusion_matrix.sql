-- Confusion counts per logged model and resolution.
WITH s AS (SELECT DISTINCT * FROM scored_buckets WHERE prediction_prob IS NOT NULL),
cm AS (
    SELECT model, resolution,
           count(*) FILTER (WHERE prediction_prob > 0.5 AND gt = 1) AS tp,
           count(*) FILTER (WHERE prediction_prob > 0.5 AND gt <> 1) AS fp,
           count(*) FILTER (WHERE prediction_prob <= 0.5 AND gt <> 1) AS tn,
           count(*) FILTER (WHERE prediction_prob <= 0.5 AND gt = 1) AS fn
    FROM s GROUP BY ALL
)
SELECT model, resolution, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn FROM cm
