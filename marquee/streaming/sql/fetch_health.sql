-- uses: judged_responses
WITH seconds AS (
    SELECT floor(epoch(fetched_at)) AS second, count(*) AS count, count(reason) AS bad
    FROM judged_responses
    GROUP BY ALL
)
SELECT to_timestamp(floor(second / 3600) * 3600) AS hour_start, sum(count)::BIGINT AS responses,
       sum(bad)::BIGINT AS bad_responses, max(count) AS peak_per_second,
       count(*) FILTER (count > 4) AS seconds_over_limit
FROM seconds
GROUP BY ALL
