-- Note instants as epoch ms, ISO and display text, and the clock-text check.
WITH a AS (SELECT *, make_timestamp(epoch_seconds * 1000000) AS ts FROM annotations)
SELECT note_id, epoch_seconds * 1000 AS epoch_ms, strftime(ts, '%Y-%m-%dT%H:%M:%S.000Z') AS iso,
       strftime(ts, '%Y-%m-%d %H:%M:%S UTC') AS display,
       (time = strftime(ts, '%H:%M:%S') OR time = strftime(ts, '%H:%M')) AS time_ok
FROM a
