-- The late snapshots that fill a hole in the history.
-- uses: incoming_snapshots
SELECT *
FROM incoming_snapshots ANTI JOIN now_playing USING (country_id, now_playing_date)
WHERE now_playing_date < (SELECT max(now_playing_date) FROM now_playing)
