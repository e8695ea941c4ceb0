-- The snapshot table once all landed listings are loaded.
-- uses: good_responses, incoming_snapshots
SELECT * FROM now_playing
WHERE now_playing_date NOT IN (SELECT fetch_date FROM good_responses WHERE endpoint = 'now_playing')
UNION ALL
SELECT * FROM incoming_snapshots
