-- uses: showings
SELECT year_month, country_code,
       row_number() OVER (PARTITION BY year_month, country_code
                          ORDER BY count(*) DESC, company_id)::INTEGER AS place,
       company_id, count(*) AS listing_days, count(*) / total AS share
FROM (SELECT *, count(*) OVER (PARTITION BY year_month, country_code) AS total FROM showings)
JOIN production_company USING (movie_id)
GROUP BY year_month, country_code, company_id, total
QUALIFY place <= 10
