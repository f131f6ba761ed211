SELECT *, lag(updated_date) OVER w AS previous_date, lag(amount) OVER w AS previous_amount
FROM (SELECT group_id, updated_date, max(amount) AS amount FROM member_counts GROUP BY ALL)
WINDOW w AS (PARTITION BY group_id ORDER BY updated_date)
