-- The earliest 80 percent of each resolution train.
SELECT pump_index, resolution, timezone('UTC', date) AS date, gt,
       CASE WHEN row_number() OVER (PARTITION BY resolution ORDER BY date, pump_index)
                 <= floor(0.8 * count(*) OVER (PARTITION BY resolution)) THEN 'train' ELSE 'test' END AS split
FROM feature_history
