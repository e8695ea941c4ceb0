WITH expected AS (
    SELECT country_id, country_code,
           unnest(generate_series(
               coalesce(initial_date_tracked, (SELECT min(now_playing_date) FROM now_playing)),
               (SELECT max(now_playing_date) FROM now_playing),
               INTERVAL 1 DAY))::DATE AS now_playing_date
    FROM tracked_country_list
),
absent AS (
    SELECT *,
           now_playing_date
           - row_number() OVER (PARTITION BY country_id ORDER BY now_playing_date)::INTEGER AS gap
    FROM expected ANTI JOIN now_playing USING (country_id, now_playing_date)
)
SELECT country_id, min(now_playing_date) AS gap_start, country_code,
       max(now_playing_date) AS gap_end, count(*)::INTEGER AS gap_days
FROM absent
GROUP BY country_id, country_code, gap
