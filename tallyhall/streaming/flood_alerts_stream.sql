WITH posts AS (
    SELECT * FROM {{posted_updates}} QUALIFY row_number() OVER (PARTITION BY group_id, msg_id ORDER BY update_id) = 1
), first_check AS (
    SELECT *, 1 AS check_no, time_bucket(INTERVAL 10 SECOND, message_date) AS bucket_start,
           row_number() OVER (PARTITION BY group_id, user_id, bucket_start ORDER BY message_date, msg_id) AS n
    FROM posts
), second_check AS (
    SELECT *, 2 AS check_no, time_bucket(INTERVAL 300 SECOND, message_date) AS bucket_start,
           row_number() OVER (PARTITION BY group_id, user_id, bucket_start ORDER BY message_date, msg_id) AS n
    FROM (SELECT * EXCLUDE (check_no, bucket_start, n) FROM first_check WHERE n <= 4)
)
SELECT group_id, user_id, check_no, bucket_start, count(*) AS seen,
       any_value(msg_id) FILTER (n = [5, 20][check_no]) AS hit_msg_id
FROM (SELECT * FROM first_check UNION ALL SELECT * FROM second_check)
GROUP BY ALL HAVING hit_msg_id IS NOT NULL
