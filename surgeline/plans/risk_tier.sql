-- Risk tier of every logged score; a missing probability is stable.
SELECT DISTINCT symbol, resolution, timezone('UTC', bucket_start) AS bucket_start, model, prediction_prob,
       CASE WHEN coalesce(prediction_prob, 0) > 0.7 THEN 'HIGH RISK'
            WHEN coalesce(prediction_prob, 0) > 0.4 THEN 'CAUTION' ELSE 'STABLE' END AS tier
FROM scored_buckets
