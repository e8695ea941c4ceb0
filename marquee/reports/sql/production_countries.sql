SELECT origin_country, count(DISTINCT movie_id) AS movie_count,
       rank() OVER (ORDER BY movie_count DESC)::INTEGER AS country_rank
FROM production_company JOIN movie USING (movie_id)
WHERE origin_country IS NOT NULL
GROUP BY origin_country
ORDER BY movie_count DESC
