-- uses: showings
SELECT DISTINCT title, popularity, now_playing_date
FROM showings
WHERE title = 'Ombrelith' AND now_playing_date = DATE '2019-06-06'
