-- uses: review_authors
SELECT country_code, now_playing_date, author, count_country_reviews,
       rank() OVER (PARTITION BY country_code, now_playing_date
                    ORDER BY count_country_reviews DESC)::INTEGER AS author_rank
FROM review_authors
QUALIFY author_rank <= 1
