-- uses: missing_movies
SELECT DISTINCT 'movie/now_playing?language=en-US&region=' || country_code AS request,
       'now_playing' AS endpoint, NULL::BIGINT AS movie_id, country_code
FROM tracked_country_list
UNION ALL
SELECT format('movie/{}?language=en-US', movie_id), 'details', movie_id, NULL FROM missing_movies
UNION ALL
SELECT format('movie/{}/credits?language=en-US', movie_id), 'credits', movie_id, NULL
FROM missing_movies
UNION ALL
SELECT format('movie/{}/reviews?language=en-US', movie_id), 'reviews', movie_id, NULL FROM movie
