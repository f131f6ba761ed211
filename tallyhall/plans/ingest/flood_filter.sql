WITH posts AS (
    SELECT *, floor(epoch(message_date) / 10) AS short, floor(epoch(message_date) / 300) AS long
    FROM {{posted_updates}}
    QUALIFY row_number() OVER (PARTITION BY group_id, msg_id ORDER BY update_id) = 1
), first_check AS (
    SELECT *, row_number() OVER (PARTITION BY group_id, user_id, short ORDER BY message_date, msg_id) >= 5 AS out_1
    FROM posts
), second_check AS (
    SELECT *, NOT out_1 AND row_number() OVER (
        PARTITION BY group_id, user_id, long, out_1 ORDER BY message_date, msg_id) >= 20 AS out_2
    FROM first_check
), buckets AS (
    SELECT *, bool_or(out_1) OVER (PARTITION BY group_id, user_id, short) AS hit_1,
              bool_or(out_2) OVER (PARTITION BY group_id, user_id, long) AS hit_2
    FROM second_check
)
SELECT group_id, msg_id, user_id, message_date,
       CASE WHEN out_1 OR out_2 THEN 'rejected' WHEN hit_1 OR hit_2 THEN 'withdrawn' ELSE 'kept' END AS verdict,
       CASE WHEN out_1 THEN 1 WHEN out_2 THEN 2 WHEN hit_1 THEN 1 WHEN hit_2 THEN 2 END AS check_no
FROM buckets
