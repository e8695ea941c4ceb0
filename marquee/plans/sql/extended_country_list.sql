-- The tracked countries once those with landed listings are added on 2019-07-01.
SELECT *, FALSE AS is_new FROM tracked_country_list
UNION ALL
SELECT (SELECT coalesce(max(country_id), 0)
        FROM (SELECT country_id FROM tracked_country_list
              UNION ALL
              SELECT country_id FROM now_playing))
       + row_number() OVER (ORDER BY country_code),
       country_code, DATE '2019-07-01', TRUE
FROM (SELECT DISTINCT country_code FROM api_responses
      WHERE endpoint = 'now_playing' AND regexp_full_match(country_code, '[A-Z]{2}'))
ANTI JOIN tracked_country_list USING (country_code)
