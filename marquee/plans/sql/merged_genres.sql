-- The genre table once the listings from 2019-06-29 on are merged into it.
-- uses: listed_genres
WITH newest AS (
    SELECT DISTINCT movie_id, genre_id
    FROM listed_genres
    WHERE fetch_date >= DATE '2019-06-29'
    QUALIFY fetch_date = max(fetch_date) OVER (PARTITION BY movie_id)
)
SELECT * FROM genre ANTI JOIN newest USING (movie_id)
UNION ALL
SELECT * FROM newest
