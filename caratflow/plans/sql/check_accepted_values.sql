-- cart currency symbols (every cart line, copies included) without a rate
WITH v AS (SELECT unnest(cart_products).currency AS value FROM shop_events)
SELECT value, count(*) AS n FROM v
WHERE value IS NOT NULL AND value NOT IN (SELECT symbol FROM currency_rates)
GROUP BY value
