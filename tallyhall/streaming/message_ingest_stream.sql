WITH posts AS (
    SELECT group_id, msg_id, user_id, message_date,
           floor(epoch(message_date) / 10) AS short, floor(epoch(message_date) / 300) AS long
    FROM {{admitted_updates}} WHERE command IS NULL
    QUALIFY row_number() OVER (PARTITION BY group_id, msg_id ORDER BY update_id) = 1
), calm AS (
    SELECT group_id, user_id, short FROM posts GROUP BY group_id, user_id, short, long
    QUALIFY count(*) < 5 AND sum(least(count(*), 4)) OVER (PARTITION BY group_id, user_id, long) < 20
)
SELECT group_id, msg_id, user_id, message_date FROM messages
UNION ALL
SELECT group_id, msg_id, user_id, message_date
FROM posts SEMI JOIN calm USING (group_id, user_id, short) ANTI JOIN messages USING (group_id, msg_id)
