WITH people AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS size
    FROM (SELECT movie_id, person_id FROM movie_cast UNION SELECT movie_id, person_id FROM crew)
    SEMI JOIN movie USING (movie_id)
    WHERE person_id IS NOT NULL
    QUALIFY size >= 5
)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS shared_people,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM people a JOIN people b ON a.person_id = b.person_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id, a.size, b.size
HAVING similarity >= 0.5
