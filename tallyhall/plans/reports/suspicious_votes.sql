WITH judged AS (
    SELECT *, EXISTS (SELECT 1 FROM messages m WHERE m.group_id = v.group_id AND m.user_id = v.user_id) AS is_insider,
           count(*) OVER (PARTITION BY group_id ORDER BY epoch_us(vote_date)
                          RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_hour
    FROM votes v
)
SELECT group_id, count(*) AS votes, count(*) FILTER (NOT is_insider) AS outsider_votes,
       avg(vote) FILTER (is_insider) AS insider_mean, avg(vote) FILTER (NOT is_insider) AS outsider_mean,
       max(in_hour) AS peak_votes, first(vote_date ORDER BY in_hour DESC, vote_date) AS peak_start
FROM judged GROUP BY group_id HAVING count(*) >= 10
