-- Notes inside every cursor's window; a note without a symbol applies to every coin.
WITH c AS (SELECT cursor_id, symbol, epoch(cursor_time)::BIGINT AS sec, width_minutes FROM view_cursors)
SELECT c.cursor_id, a.note_id, a.epoch_seconds - c.sec AS offset_seconds, a.text
FROM c JOIN annotations a ON (a.symbol = c.symbol OR a.symbol IS NULL)
 AND a.epoch_seconds BETWEEN c.sec - c.width_minutes * 30 AND c.sec + c.width_minutes * 30
