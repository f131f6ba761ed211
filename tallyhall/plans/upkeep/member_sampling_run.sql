SELECT group_id,
       CASE WHEN reply_id IS NULL THEN 'unanswered' WHEN outcome = 'ok' AND r.amount IS NOT NULL THEN 'sampled'
            WHEN outcome IN ('unauthorized', 'chat_not_found') THEN 'left' ELSE 'failed' END AS result,
       CASE WHEN result = 'sampled' THEN r.amount ELSE s.amount END AS amount,
       CASE WHEN result = 'sampled' THEN called_at ELSE s.updated_date END AS updated_date,
       CASE WHEN result = 'sampled' THEN r.title ELSE n.title END AS title,
       CASE WHEN result = 'sampled' AND r.username IS NOT NULL THEN r.username ELSE n.username END AS username,
       result != 'left' AS bot_inside
FROM {{stale_member_snapshots}}
LEFT JOIN (SELECT * FROM {{last_replies}} WHERE action = 'member_count') r USING (group_id)
LEFT JOIN {{latest_samples}} s USING (group_id)
LEFT JOIN groups_ref n USING (group_id)
