-- uses: tracked_snapshots
SELECT year_month, country_code AS country, count(DISTINCT movie_id)::INTEGER AS number_of_movies,
       max(now_playing_date) AS as_of
FROM tracked_snapshots
GROUP BY ALL
