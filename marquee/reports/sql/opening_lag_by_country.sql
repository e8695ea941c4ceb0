-- uses: tracked_snapshots
WITH lags AS (
    SELECT country_code,
           min(now_playing_date) - min(min(now_playing_date)) OVER (PARTITION BY movie_id) AS days
    FROM tracked_snapshots
    GROUP BY movie_id, country_code
)
SELECT country_code, count(*) AS movie_count, count(*) FILTER (days = 0) AS opened_first,
       avg(days) AS mean_lag, median(days) AS median_lag, max(days)::INTEGER AS max_lag
FROM lags
GROUP BY country_code
