-- The monthly table after the runs of 2019-06-30 and 2019-07-01.
-- uses: incoming_snapshots
SELECT 201906 AS year_month, country_code AS country,
       count(DISTINCT movie_id)::INTEGER AS number_of_movies
FROM (FROM now_playing WHERE now_playing_date BETWEEN DATE '2019-06-01' AND DATE '2019-06-29'
      UNION ALL
      FROM incoming_snapshots WHERE now_playing_date = DATE '2019-06-30')
JOIN tracked_country_list USING (country_id)
GROUP BY country_code
