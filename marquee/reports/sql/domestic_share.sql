-- uses: showings
SELECT year_month, country_code, count(DISTINCT movie_id) AS movie_count,
       count(DISTINCT movie_id) FILTER (origin_country = country_code) AS domestic,
       movie_count - count(DISTINCT movie_id) FILTER (origin_country IS NOT NULL) AS unknown_origin,
       domestic / nullif(movie_count - unknown_origin, 0) AS domestic_share
FROM showings LEFT JOIN production_company USING (movie_id)
GROUP BY year_month, country_code
