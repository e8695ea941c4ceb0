-- The exact number of movies per country over the 28 days up to each of its listings.
-- uses: tracked_snapshots
SELECT d.country_code, d.now_playing_date, count(DISTINCT movie_id) AS movies_28d
FROM (SELECT DISTINCT country_code, now_playing_date FROM tracked_snapshots) d
JOIN tracked_snapshots s
  ON s.country_code = d.country_code AND d.now_playing_date - s.now_playing_date BETWEEN 0 AND 27
GROUP BY ALL
