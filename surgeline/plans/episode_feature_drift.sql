-- Largest gap between the distributions of an episode's values and of the coin's other episodes, at every value of the coin.
WITH r AS (SELECT DISTINCT * FROM repeat_episodes),
v AS (
    UNPIVOT (SELECT * FROM r WHERE date + INTERVAL 25 SECONDS <= event_time)
    ON std_rush_order, avg_rush_order, std_trades, std_volume, avg_volume, std_price, avg_price, avg_price_max
    INTO NAME feature VALUE value
),
u AS (SELECT symbol, event_time, feature, value FROM v WHERE NOT isnan(value)),
e AS (
    SELECT symbol, event_time, unnest(['std_rush_order', 'avg_rush_order', 'std_trades', 'std_volume', 'avg_volume', 'std_price',
        'avg_price', 'avg_price_max']) AS feature
    FROM (SELECT DISTINCT symbol, event_time FROM r)
),
n AS (
    SELECT e.symbol, e.event_time, e.feature, count(u.value) FILTER (WHERE u.event_time = e.event_time) AS n,
        count(u.value) FILTER (WHERE u.event_time <> e.event_time) AS n_others
    FROM e LEFT JOIN u ON u.symbol = e.symbol AND u.feature = e.feature GROUP BY ALL
),
c AS (SELECT symbol, feature, event_time, value, count(*) AS k FROM u GROUP BY ALL),
x AS (SELECT DISTINCT symbol, feature, value FROM u),
g AS (
    SELECT n.symbol, n.event_time, n.feature, x.value,
        sum(c.k) FILTER (WHERE c.event_time = n.event_time AND c.value <= x.value) / any_value(n.n) AS mine,
        sum(c.k) FILTER (WHERE c.event_time <> n.event_time AND c.value <= x.value) / any_value(n.n_others) AS others
    FROM n JOIN x USING (symbol, feature) JOIN c ON c.symbol = n.symbol AND c.feature = n.feature
    WHERE n.n > 0 AND n.n_others > 0 GROUP BY ALL
)
SELECT n.symbol, n.event_time, n.feature, any_value(n) AS n, any_value(n_others) AS n_others,
    max(abs(coalesce(mine, 0) - coalesce(others, 0))) FILTER (WHERE g.value IS NOT NULL) AS drift
FROM n LEFT JOIN g USING (symbol, event_time, feature)
GROUP BY n.symbol, n.event_time, n.feature
