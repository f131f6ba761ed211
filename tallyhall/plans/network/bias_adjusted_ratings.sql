WITH RECURSIVE valid AS (
    SELECT *, avg(vote) OVER () AS mean FROM votes WHERE vote BETWEEN 1 AND 5
), offsets AS (
    SELECT 1 AS step, group_id, sum(vote - mean) / (count(*) + 10) AS of_group FROM valid GROUP BY group_id
    UNION ALL
    SELECT step + 1, group_id, sum(vote - mean - of_user) / (count(*) + 10)
    FROM (SELECT step, user_id, sum(vote - mean - of_group) / (count(*) + 10) AS of_user
          FROM offsets JOIN valid USING (group_id) WHERE step < 10 GROUP BY step, user_id)
    JOIN valid USING (user_id) GROUP BY step, group_id
)
SELECT group_id, count(*) AS votes, avg(vote) AS mean_vote, any_value(mean + of_group) AS rating
FROM valid JOIN offsets USING (group_id) WHERE step = 10 GROUP BY group_id HAVING count(*) >= 10
