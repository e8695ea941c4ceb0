-- uses: tracked_snapshots
SELECT year_month, country_code AS country, count(DISTINCT movie_id)::INTEGER AS number_of_movies
FROM tracked_snapshots
GROUP BY ALL
