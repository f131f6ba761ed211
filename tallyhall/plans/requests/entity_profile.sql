WITH requests AS (
    SELECT DISTINCT update_id, TRY_CAST(args[1] AS BIGINT) AS entity_id, if(entity_id > 0, 'user', 'group') AS kind
    FROM message_updates
    WHERE user_id BETWEEN 100001 AND 100003 AND command = 'infoid' AND len(args) = 1
      AND regexp_full_match(args[1], '-?[0-9]{1,18}')
)
SELECT r.*, coalesce(user_id, group_id) IS NOT NULL AS found, coalesce(u.lang, g.lang) AS lang,
       coalesce(u.banned_on, g.banned_on) AS banned_on, coalesce(u.banned_until, g.banned_until) AS banned_until,
       coalesce(message_date, last_date) AS last_seen, region, tg_lang, bot_blocked, weekly_own_digest,
       date_trunc('second', registered_at + INTERVAL 500 MILLISECOND) AS registered_at,
       nsfw, joined_the_bot, ban_reason, bot_inside,
       MAP {'a': 'news', 'b': 'science_and_education', 'c': 'religion', 'd': 'entertainment', 'e': 'family_and_home',
            'f': 'sport', 'g': 'art_and_culture', 'h': 'politics', 'i': 'information_technology',
            'j': 'game_and_apps', 'k': 'love', 'l': 'tourism', 'm': 'economics'}[category] AS category_name
FROM requests r
LEFT JOIN bot_users u ON user_id = if(kind = 'user', entity_id, NULL)
LEFT JOIN chat_groups g ON group_id = if(kind = 'group', entity_id, NULL)
