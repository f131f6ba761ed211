WITH presence AS (
    SELECT group_id, user_id, bool_or(message_date > TIMESTAMP '2024-01-24') AS lately,
           bool_or(message_date BETWEEN TIMESTAMP '2024-01-17' AND TIMESTAMP '2024-01-24') AS previously,
           bool_or(message_date < TIMESTAMP '2024-01-17') AS long_ago
    FROM messages GROUP BY group_id, user_id
)
SELECT group_id, count(*) FILTER (lately AND previously) AS stayed, count(*) FILTER (previously AND NOT lately) AS lost,
       count(*) FILTER (lately AND long_ago AND NOT previously) AS returned,
       count(*) FILTER (lately AND NOT long_ago AND NOT previously) AS joined,
       stayed / nullif(stayed + lost, 0) AS retention
FROM presence WHERE lately OR previously GROUP BY group_id
