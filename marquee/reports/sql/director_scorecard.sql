-- uses: directed_movies
SELECT *
FROM (SELECT person_id, count(*) AS movie_count,
             (sum(budget) FILTER (budget > 0))::BIGINT AS total_budget
      FROM directed_movies GROUP BY ALL)
JOIN (SELECT person_id, count(country_id) AS snapshot_rows,
             count(DISTINCT country_id) AS country_count
      FROM directed_movies LEFT JOIN now_playing USING (movie_id) GROUP BY ALL) USING (person_id)
JOIN (SELECT person_id, count(review_id) AS review_rows
      FROM directed_movies LEFT JOIN reviews USING (movie_id) GROUP BY ALL) USING (person_id)
