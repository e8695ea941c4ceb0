-- uses: incoming_reviews
SELECT l.movie_id, l.review_id,
       CASE WHEN s.movie_id IS NULL THEN 'new' ELSE 'edited' END AS change,
       CASE WHEN s.movie_id IS NOT NULL THEN concat_ws(
           ',',
           CASE WHEN l.author IS DISTINCT FROM s.author THEN 'author' END,
           CASE WHEN l.review_text IS DISTINCT FROM s.review_text THEN 'review_text' END,
           CASE WHEN l.url IS DISTINCT FROM s.url THEN 'url' END) END AS changed_columns
FROM (FROM incoming_reviews SEMI JOIN movie USING (movie_id)) l
LEFT JOIN reviews s ON s.movie_id = l.movie_id AND s.review_id = l.review_id
WHERE changed_columns IS DISTINCT FROM ''
