WITH updates AS (
    FROM message_updates UNION FROM command_updates
), private AS (
    FROM updates WHERE chat_type = 'private' AND user_id IS NOT NULL
), typed AS (
    SELECT update_id, if(starts_with(args[1], 'p='), list_reverse(args), args) AS words,
           lower(if(starts_with(words[1], '@'), replace(words[1], '@', ''), words[1])) AS handle,
           CASE WHEN starts_with(words[1], 'p=') THEN NULL WHEN len(words) = 1 THEN 1
                WHEN len(words) = 2 AND regexp_full_match(words[2], 'p=[0-9]{1,9}') THEN words[2][3:]::BIGINT
           END AS asked
    FROM private WHERE command = 'groupleaderboard'
), requests AS (
    SELECT update_id, true AS in_private, asked, CASE WHEN count(group_id) = 1 THEN min(group_id) END AS group_id,
           CASE WHEN coalesce(asked, 0) = 0 THEN 'malformed' WHEN count(r.group_id) = 0 THEN 'unknown'
                WHEN count(r.group_id) > 1 THEN 'ambiguous' END AS problem
    FROM typed LEFT JOIN groups_ref r ON handle = lower(username) GROUP BY update_id, asked
    UNION ALL
    SELECT update_id, true, 1, args[1][27:]::BIGINT, NULL FROM private
    WHERE command = 'start' AND regexp_full_match(args[1], 'groupleaderboarddirectlink-?[0-9]{1,18}')
    UNION ALL
    SELECT DISTINCT update_id, false,
           CASE WHEN len(args) IS DISTINCT FROM 1 THEN 1
                WHEN regexp_full_match(args[1], '[0-9]{1,9}') THEN args[1]::BIGINT ELSE 0 END AS asked, group_id,
           CASE WHEN coalesce(sender_status, '') NOT IN ('creator', 'administrator') THEN 'not_an_admin'
                WHEN asked = 0 THEN 'malformed' END
    FROM updates
    WHERE command = 'groupleaderboard' AND chat_type = 'group'
      AND group_id IS NOT NULL AND user_id IS NOT NULL AND group_username IS NOT NULL
)
SELECT update_id, coalesce(slot, 0) AS slot, coalesce(problem, if(slot IS NULL, 'empty', 'served')) AS status,
       r.group_id, page, pages, user_id, messages, rank, if(in_private, private_name, public_name) AS shown_name
FROM requests r
LEFT JOIN {{poster_pages}} p ON p.group_id = r.group_id AND page = least(asked, pages) AND problem IS NULL
