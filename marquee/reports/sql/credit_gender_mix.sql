SELECT year(release_date)::INTEGER AS release_year, department, count(*) AS credits,
       count(*) FILTER (gender = 1) AS gender_1, count(*) FILTER (gender = 2) AS gender_2,
       count(*) FILTER (gender IS NULL OR gender NOT IN (1, 2)) AS gender_other
FROM (SELECT movie_id, 'Acting' AS department, gender FROM movie_cast
      UNION ALL
      SELECT movie_id, department, gender FROM crew)
JOIN movie USING (movie_id)
GROUP BY ALL
