-- The reviews as a reader of the exported files gets them.
SELECT movie_id, nullif(review_id, '') AS review_id, nullif(author, '') AS author,
       nullif(review_text, '') AS review_text, nullif(url, '') AS url
FROM reviews
