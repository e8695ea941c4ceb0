WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id, country_id ORDER BY now_playing_date)
              - row_number() OVER (PARTITION BY movie_id, country_id, vote_average
                                   ORDER BY now_playing_date) AS period
    FROM now_playing
)
SELECT movie_id, country_id, min(now_playing_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY movie_id, country_id ORDER BY valid_from) AS valid_to,
       vote_average, count(*) AS snapshot_rows
FROM marked
GROUP BY movie_id, country_id, vote_average, period
