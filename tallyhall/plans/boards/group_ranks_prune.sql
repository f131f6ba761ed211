WITH second_run AS (
    SELECT group_id, lang FROM chat_groups
    ANTI JOIN (SELECT group_id FROM service_replies
               WHERE outcome = 'unauthorized' AND called_at < TIMESTAMP '2024-02-05') USING (group_id)
    WHERE bot_inside AND (banned_until IS NULL OR banned_until < TIMESTAMP '2024-02-05')
      AND group_id IN (SELECT group_id FROM messages WHERE message_date > TIMESTAMP '2024-02-05'
                       UNION SELECT group_id FROM member_counts
                       UNION SELECT group_id FROM votes GROUP BY group_id HAVING count(*) >= 10)
)
SELECT coalesce(a.group_id, b.group_id) AS group_id, coalesce(a.region, b.lang) AS region,
       CASE WHEN b.group_id IS NULL THEN 'removed' WHEN a.group_id IS NULL THEN 'added' ELSE 'replaced' END AS effect
FROM {{group_ranks}} a FULL JOIN second_run b ON a.group_id = b.group_id
