-- Quality profile of every stored trade file.
SELECT file_name, count(*)::BIGINT AS rows, count(DISTINCT trade_id)::BIGINT AS trades,
       (count(*) - count(DISTINCT trade_id))::BIGINT AS repeated,
       count(*) FILTER (WHERE NOT coalesce("timestamp" IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL
                                         AND side IN ('buy', 'sell'), false))::BIGINT AS unusable,
       count(*) FILTER (WHERE lower(side) IN ('buy', 'sell') AND side NOT IN ('buy', 'sell'))::BIGINT AS side_case,
       make_timestamp(min("timestamp") * 1000) AS first_time, make_timestamp(max("timestamp") * 1000) AS last_time,
       count(DISTINCT symbol)::BIGINT AS symbols
FROM trades GROUP BY file_name
