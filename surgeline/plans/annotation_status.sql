-- Future, recent and past notes per cursor, and its newest recent note.
WITH c AS (SELECT cursor_id, symbol, epoch(cursor_time)::BIGINT AS sec FROM view_cursors),
p AS (
    SELECT c.cursor_id, a.note_id, a.epoch_seconds AS e, c.sec - a.epoch_seconds AS age
    FROM c JOIN annotations a ON a.symbol = c.symbol OR a.symbol IS NULL
)
SELECT c.cursor_id, count(p.note_id) FILTER (WHERE age < 0)::BIGINT AS future,
       count(p.note_id) FILTER (WHERE age >= 0 AND age < 300)::BIGINT AS recent,
       count(p.note_id) FILTER (WHERE age >= 300)::BIGINT AS past,
       arg_min(p.note_id, row(-e, p.note_id)) FILTER (WHERE age >= 0 AND age < 300) AS latest_recent
FROM c LEFT JOIN p USING (cursor_id) GROUP BY c.cursor_id
