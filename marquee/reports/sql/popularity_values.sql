-- All popularity values per month and country, ascending, from which quantiles can be read.
-- uses: tracked_snapshots
SELECT year_month, country_code, list(popularity ORDER BY popularity) AS popularity_values
FROM tracked_snapshots
WHERE popularity IS NOT NULL
GROUP BY ALL
ORDER BY year_month, country_code
