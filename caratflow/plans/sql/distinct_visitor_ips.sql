-- distinct non-NULL, non-empty visitor addresses, exact text
SELECT DISTINCT ip FROM shop_events WHERE ip IS NOT NULL AND ip <> ''
