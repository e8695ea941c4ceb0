-- uses: listing_entries
SELECT movie_id, unnest(['details', 'credits']) AS endpoint,
       'movie/' || movie_id || unnest(['', '/credits']) AS request_path
FROM (SELECT DISTINCT movie_id
      FROM listing_entries
      SEMI JOIN tracked_country_list USING (country_code)
      ANTI JOIN movie USING (movie_id)
      WHERE fault IS NULL)
