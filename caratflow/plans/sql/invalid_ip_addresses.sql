-- visitor addresses that are not valid address text, with a reason
WITH addrs AS (SELECT DISTINCT ip FROM shop_events WHERE ip IS NOT NULL AND ip <> ''),
texts AS (SELECT ip AS txt FROM addrs),
conv AS MATERIALIZED (
  -- address text -> (family, fixed-width lower-case hex) for valid addresses
  SELECT txt, 4 AS fam,
         printf('%02x%02x%02x%02x', p[1]::INT, p[2]::INT, p[3]::INT, p[4]::INT) AS hex
  FROM (SELECT txt, string_split(txt, '.') AS p FROM texts
        WHERE regexp_full_match(txt, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'))
  WHERE p[1]::INT <= 255 AND p[2]::INT <= 255 AND p[3]::INT <= 255 AND p[4]::INT <= 255
  UNION ALL
  SELECT txt, 6, lower(array_to_string(list_transform(g, lambda x: lpad(x, 4, '0')), ''))
  FROM (
    SELECT txt, string_split(txt, ':') AS g FROM texts
    WHERE regexp_full_match(txt, '[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}')
    UNION ALL
    SELECT txt, list_concat(hg, list_transform(range(8 - len(hg) - len(tg)), lambda i: '0'), tg)
    FROM (SELECT txt,
                 CASE WHEN split_part(txt, '::', 1) = '' THEN []::VARCHAR[] ELSE string_split(split_part(txt, '::', 1), ':') END AS hg,
                 CASE WHEN split_part(txt, '::', 2) = '' THEN []::VARCHAR[] ELSE string_split(split_part(txt, '::', 2), ':') END AS tg
          FROM texts
          WHERE regexp_full_match(txt, '([0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4})*)?::([0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4})*)?'))
    WHERE len(hg) + len(tg) <= 7
  )
)
SELECT ip AS ip_address,
       CASE WHEN ip <> trim(ip) THEN 'surrounding white space'
            WHEN regexp_full_match(ip, '[0-9.]+') THEN 'not a valid IPv4 address'
            WHEN strpos(ip, ':') > 0 THEN 'not a valid IPv6 address'
            ELSE 'not an IP address' END AS error_message
FROM addrs WHERE ip NOT IN (SELECT txt FROM conv)
