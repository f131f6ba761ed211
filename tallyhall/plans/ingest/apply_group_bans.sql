WITH typed AS (
    SELECT DISTINCT update_id, message_date, command, args, string_split(array_to_string(args, ' '), ' for ') AS pieces
    FROM message_updates WHERE user_id BETWEEN 100001 AND 100003
), commands AS (
    SELECT update_id, pieces[1] AS target, message_date AS banned_on,
           message_date + to_days(TRY_CAST(pieces[2] AS INT)) AS banned_until, pieces[3] AS ban_reason
    FROM typed WHERE command = 'bangroup' AND regexp_full_match(pieces[2], '[0-9]{1,5}')
    UNION ALL BY NAME
    SELECT update_id, args[1] AS target FROM typed WHERE command = 'unbangroup' AND len(args) = 1
), last_commands AS (
    SELECT *, count(*) OVER same_group AS commands, count(banned_on) OVER same_group AS bans
    FROM commands WINDOW same_group AS (PARTITION BY target)
    QUALIFY update_id = max(update_id) OVER same_group
)
SELECT group_id,
       CASE WHEN target IS NULL THEN g.banned_on ELSE c.banned_on END AS banned_on,
       CASE WHEN target IS NULL THEN g.banned_until ELSE c.banned_until END AS banned_until,
       CASE WHEN target IS NULL THEN g.ban_reason ELSE c.ban_reason END AS ban_reason,
       CASE WHEN bans > 0 THEN false ELSE bot_inside END AS bot_inside,
       coalesce(commands, 0) AS commands
FROM chat_groups g LEFT JOIN last_commands c ON target = group_id::VARCHAR
