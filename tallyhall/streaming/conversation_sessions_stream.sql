WITH paused AS (
    SELECT *, message_date >= lag(message_date) OVER (PARTITION BY group_id ORDER BY message_date)
                              + INTERVAL 30 MINUTE AS after_pause
    FROM messages
), counted AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY group_id ORDER BY message_date) AS pauses FROM paused
)
SELECT group_id, min(message_date) AS started_at, max(message_date) AS ended_at, count(*) AS messages,
       count(DISTINCT user_id) AS posters
FROM counted GROUP BY group_id, pauses
