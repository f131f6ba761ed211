WITH pressed AS (
    SELECT DISTINCT *,
           regexp_extract(payload, '^set_(group_lang_|group_category:|adult_|weekly_group_digest:)') AS button,
           substr(payload, length(button) + 1) AS choice
    FROM button_presses
), chosen AS (
    SELECT group_id, count(*) AS presses,
           last(choice ORDER BY update_id) FILTER (button = 'set_group_lang_') AS lang,
           last(choice ORDER BY update_id) FILTER (button = 'set_group_category:') AS category,
           last(choice = 'true' ORDER BY update_id) FILTER (button = 'set_adult_') AS nsfw,
           last(choice = 'true' ORDER BY update_id) FILTER (button = 'set_weekly_group_digest:') AS weekly_digest
    FROM pressed
    WHERE button = 'set_weekly_group_digest:' OR (button != '' AND sender_status = 'creator')
    GROUP BY group_id
)
SELECT group_id, coalesce(c.lang, g.lang) AS lang, coalesce(c.category, g.category) AS category,
       coalesce(c.nsfw, g.nsfw) AS nsfw, coalesce(c.weekly_digest, g.weekly_digest) AS weekly_digest,
       coalesce(presses, 0) AS presses
FROM chat_groups g LEFT JOIN chosen c USING (group_id)
