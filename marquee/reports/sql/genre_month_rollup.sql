-- uses: showings
SELECT (3 - bit_count(grouping(year_month, country_code, genre_name)))::INTEGER AS depth,
       year_month, country_code, genre_name, count(DISTINCT movie_id) AS movie_count
FROM showings JOIN genre USING (movie_id) JOIN genre_type USING (genre_id)
GROUP BY ROLLUP (year_month, country_code, genre_name)
HAVING movie_count > 0
