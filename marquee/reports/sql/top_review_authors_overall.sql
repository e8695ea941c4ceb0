-- uses: showings
SELECT country_code, author, count(DISTINCT review_id) AS review_count,
       rank() OVER (PARTITION BY country_code ORDER BY review_count DESC)::INTEGER AS author_rank
FROM showings JOIN reviews USING (movie_id)
GROUP BY country_code, author
QUALIFY author_rank <= 10
