WITH replies AS (SELECT DISTINCT * FROM service_replies), attempts AS (
    SELECT 'user' AS kind, user_id AS recipient_id, outcome, NOT bot_blocked AS was_reachable
    FROM replies JOIN bot_users USING (user_id) WHERE action = 'user_digest'
    UNION ALL
    SELECT 'group', group_id, outcome, bot_inside
    FROM replies JOIN chat_groups USING (group_id) WHERE action = 'group_digest'
)
SELECT kind, recipient_id, count(*) AS attempts, bool_or(outcome = 'ok') AS delivered,
       bool_or(outcome = 'unauthorized') AS refused, was_reachable AND NOT refused AS reachable
FROM attempts GROUP BY kind, recipient_id, was_reachable
