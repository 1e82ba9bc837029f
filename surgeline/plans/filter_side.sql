-- Trades whose side is exactly 'buy'.
SELECT * FROM trades WHERE side = 'buy'
