SELECT p.*, CASE WHEN m.msg_id IS NOT NULL THEN 'in_log'
                 WHEN update_id = min(update_id) OVER (PARTITION BY p.group_id, p.msg_id) THEN 'appended'
                 ELSE 'repeat' END AS effect
FROM {{posted_updates}} p
LEFT JOIN messages m ON m.group_id = p.group_id AND m.msg_id = p.msg_id
