WITH RECURSIVE events AS (
    SELECT update_id, message_date,
           coalesce(reply_user_id = 900001 AND starts_with(reply_text, chr(65279)), false) AS is_feedback,
           if(is_feedback, user_id, forward_user_id) AS person,
           row_number() OVER (PARTITION BY person ORDER BY message_date, update_id) AS n
    FROM {{private_updates}}
    WHERE is_feedback OR (user_id = 100001 AND reply_user_id IN (900001, 100001) AND forward_user_id IS NOT NULL)
), replayed AS (
    SELECT update_id, person, n, if(is_feedback, message_date, NULL) AS window_start, 1 AS tried FROM events WHERE n = 1
    UNION ALL
    SELECT e.update_id, e.person, e.n,
           CASE WHEN NOT is_feedback THEN NULL WHEN message_date < window_start + INTERVAL 7 DAY THEN window_start
                ELSE message_date END,
           if(message_date < window_start + INTERVAL 7 DAY, tried + 1, 1)
    FROM replayed p JOIN events e ON e.person = p.person AND e.n = p.n + 1
)
SELECT update_id, person AS user_id, tried <= 6 AS allowed, window_start, least(tried, 6) AS used
FROM replayed WHERE window_start IS NOT NULL
