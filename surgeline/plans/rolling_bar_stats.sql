-- Ten-bar rolling mean and sample std of bar quote volume.
WITH u AS (
    SELECT DISTINCT ON (symbol, trade_id) symbol, trade_id, "timestamp" AS ms, side, price, amount, price * amount AS qv
    FROM trades
    WHERE "timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL AND side = 'buy'
),
m AS (SELECT symbol, ms - ms % 5000 AS b, ms, count(*) AS n FROM u GROUP BY ALL),
r AS (SELECT symbol, b, count(*) FILTER (WHERE n >= 2) AS rush FROM m GROUP BY ALL),
a AS (
    SELECT symbol, ms - ms % 5000 AS b, count(*) AS buys, sum(qv) AS qv, sum(amount) AS amt,
           avg(price) AS mp, max(price) AS mx
    FROM u GROUP BY ALL
),
bars AS (SELECT * FROM a JOIN r USING (symbol, b))
SELECT symbol, make_timestamp(b * 1000) AS date,
       CASE WHEN count(*) OVER w >= 10 THEN avg(qv) OVER w END AS vol_mean,
       CASE WHEN count(*) OVER w >= 10 THEN stddev_samp(qv) OVER w END AS vol_std
FROM bars
WINDOW w AS (PARTITION BY symbol ORDER BY b ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
