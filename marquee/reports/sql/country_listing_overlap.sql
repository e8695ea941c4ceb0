-- uses: tracked_snapshots
WITH played AS (
    SELECT *, count(*) OVER (PARTITION BY year_month, country_code) AS size
    FROM (SELECT DISTINCT year_month, country_code, movie_id FROM tracked_snapshots)
)
SELECT year_month, a.country_code AS country_a, b.country_code AS country_b,
       count(*) AS shared_movies, count(*) / (a.size + b.size - count(*)) AS similarity
FROM played a JOIN played b USING (year_month, movie_id)
WHERE a.country_code < b.country_code
GROUP BY year_month, a.country_code, b.country_code, a.size, b.size
