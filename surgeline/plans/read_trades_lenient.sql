-- Replay trades parsed leniently from raw replay lines.
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS body FROM replay_lines),
f AS (
    SELECT file_name, line_no, body, trim(string_split(body, ',')[1]) AS ts, trim(string_split(body, ',')[2]) AS side,
           TRY_CAST(trim(string_split(body, ',')[3]) AS DOUBLE) AS pr, TRY_CAST(trim(string_split(body, ',')[4]) AS DOUBLE) AS am
    FROM l
),
k AS (
    SELECT * FROM f
    WHERE line_no <> 1 AND NOT starts_with(body, '#') AND body <> '' AND regexp_matches(ts, '^[0-9]+$')
      AND TRY_CAST(ts AS BIGINT) IS NOT NULL
),
v AS (
    SELECT file_name, line_no, nullif(regexp_extract(file_name, '^replay[_ ]([^_ ]+)', 1), '') AS symbol,
           TRY_CAST(ts AS BIGINT) AS ms, side,
           CASE WHEN isnan(pr) THEN NULL ELSE pr END AS price, CASE WHEN isnan(am) THEN NULL ELSE am END AS amount
    FROM k
)
SELECT file_name, line_no, symbol, make_timestamp(ms * 1000) AS time, side, price, amount, price * amount AS quote_volume
FROM v
