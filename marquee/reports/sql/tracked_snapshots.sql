-- The snapshots of tracked countries.
SELECT now_playing.*, country_code,
       (year(now_playing_date) * 100 + month(now_playing_date))::INTEGER AS year_month
FROM now_playing JOIN tracked_country_list USING (country_id)
