-- Train before 2020-05-29 UTC.
SELECT pump_index, resolution, timezone('UTC', date) AS date, gt,
       CASE WHEN date < TIMESTAMPTZ '2020-05-29 00:00:00+00' THEN 'train' ELSE 'test' END AS split
FROM feature_history
