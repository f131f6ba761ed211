WITH RECURSIVE triggers AS (
    SELECT update_id, group_id, message_date, floor(epoch(message_date)) AS second,
           row_number() OVER (PARTITION BY group_id ORDER BY message_date, update_id) AS n
    FROM (SELECT DISTINCT * FROM message_updates) LEFT JOIN chat_groups USING (group_id)
    WHERE chat_type = 'group' AND sender_status = 'creator' AND group_id IS NOT NULL AND group_username IS NOT NULL
      AND user_id IS NOT NULL AND lang IS NULL AND NOT coalesce(list_contains(new_member_ids, 900001), false)
), replayed AS (
    SELECT group_id, n, second AS last_sent, true AS sends FROM triggers WHERE n = 1
    UNION ALL
    SELECT t.group_id, t.n, if(second > last_sent + 60, second, last_sent), second > last_sent + 60
    FROM replayed p JOIN triggers t ON t.group_id = p.group_id AND t.n = p.n + 1
)
SELECT update_id, group_id, message_date, row_number() OVER (PARTITION BY group_id ORDER BY n) AS reminder_no
FROM triggers JOIN replayed USING (group_id, n) WHERE sends
