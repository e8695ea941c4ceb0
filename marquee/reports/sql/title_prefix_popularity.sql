-- uses: showings
SELECT DISTINCT title, popularity, now_playing_date
FROM showings
WHERE title LIKE 'Vantigors%' AND country_code = 'GB' AND now_playing_date = DATE '2019-06-06'
