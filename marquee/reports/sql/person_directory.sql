WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY person_id, name) AS uses
    FROM (SELECT movie_id, person_id, name, TRUE AS is_cast FROM movie_cast
          UNION ALL
          SELECT movie_id, person_id, name, FALSE FROM crew)
    WHERE person_id IS NOT NULL
)
SELECT person_id, first(name ORDER BY uses DESC, name) FILTER (name IS NOT NULL) AS name,
       count(DISTINCT name) AS spellings, count(*) FILTER (is_cast) AS cast_credits,
       count(*) FILTER (NOT is_cast) AS crew_credits, count(DISTINCT movie_id) AS movie_count
FROM credits
GROUP BY person_id
