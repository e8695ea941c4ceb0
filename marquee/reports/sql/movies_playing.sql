-- uses: showings
SELECT DISTINCT country_code, now_playing_date, title
FROM showings
WHERE country_code = 'GB' AND now_playing_date = DATE '2019-06-06'
