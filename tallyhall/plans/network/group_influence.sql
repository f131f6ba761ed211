WITH RECURSIVE edges AS (
    SELECT group_id, user_id, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS attention,
           count(*) OVER (PARTITION BY group_id) AS posters, count(DISTINCT group_id) OVER () AS n
    FROM messages GROUP BY group_id, user_id
), scores AS (
    SELECT DISTINCT 0 AS step, group_id, posters, 1 / n AS score FROM edges
    UNION ALL
    SELECT step + 1, group_id, posters, 0.15::DOUBLE / n + 0.85 * sum(received * attention)
    FROM (SELECT step, user_id, sum(score / s.posters) AS received
          FROM scores s JOIN edges USING (group_id) WHERE step < 10 GROUP BY step, user_id)
    JOIN edges USING (user_id) GROUP BY step, group_id, posters, n
)
SELECT group_id, posters, score FROM scores WHERE step = 10
