-- uses: judged_responses
SELECT response_id, endpoint, fetch_date, reason FROM judged_responses WHERE reason IS NOT NULL
