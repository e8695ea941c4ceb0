-- uses: incoming_listings
SELECT movie_id, country_id, fetch_date AS now_playing_date, vote_count, vote_average, popularity
FROM incoming_listings JOIN tracked_country_list USING (country_code)
