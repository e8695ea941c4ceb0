SELECT a.origin_country AS country_a, b.origin_country AS country_b,
       count(DISTINCT movie_id) AS movie_count
FROM production_company a JOIN production_company b USING (movie_id) JOIN movie USING (movie_id)
WHERE a.origin_country < b.origin_country
GROUP BY ALL
