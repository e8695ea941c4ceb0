-- uses: judged_responses
SELECT endpoint, fetch_date, member, count(DISTINCT response_id) AS with_member, responses
FROM (SELECT *, unnest(json_keys(doc)) AS member,
             count(*) OVER (PARTITION BY endpoint, fetch_date) AS responses
      FROM judged_responses
      WHERE doc IS NOT NULL)
GROUP BY ALL
