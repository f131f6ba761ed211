SELECT group_id, coalesce(banned_until >= TIMESTAMP '2024-01-31', false) AS banned,
       CASE WHEN banned THEN banned_until END AS banned_until, CASE WHEN banned THEN notice END AS notice
FROM {{ban_texts}}
