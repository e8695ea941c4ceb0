-- uses: listed_genres
SELECT DISTINCT movie_id, genre_id FROM listed_genres
