WITH activity AS (
    SELECT group_id, day, count(*) AS messages, count(DISTINCT user_id) AS posters,
           count(DISTINCT user_id) FILTER (day = first_day) AS first_posters
    FROM (SELECT *, message_date::DATE AS day, min(day) OVER (PARTITION BY group_id, user_id) AS first_day
          FROM messages)
    GROUP BY group_id, day
)
SELECT a.*, amount AS members, CASE WHEN amount > 0 THEN posters / amount END AS poster_share
FROM activity a LEFT JOIN member_counts s ON s.group_id = a.group_id AND updated_date < day + INTERVAL 1 DAY
QUALIFY row_number() OVER (PARTITION BY a.group_id, day ORDER BY updated_date DESC, amount DESC) = 1
