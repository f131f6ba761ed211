WITH notices AS (
    SELECT update_id, group_id,
           CASE WHEN group_username IS NULL THEN 'not_public' WHEN barred THEN 'banned'
                WHEN g.lang IS NULL THEN 'choose_language' ELSE 'welcome_back' END AS kind,
           if(g.lang IN ('it', 'pt'), g.lang, 'en') AS lang, group_username IS NULL OR barred AS leaves, notice
    FROM {{gated_updates}} LEFT JOIN chat_groups g USING (group_id) LEFT JOIN {{ban_texts}} USING (group_id)
    WHERE chat_type = 'group' AND group_id IS NOT NULL AND user_id IS NOT NULL
      AND (group_username IS NULL OR list_contains(new_member_ids, 900001))
)
SELECT update_id, group_id, kind, n.lang, leaves,
       if(kind = 'banned', notice, printf(coalesce(own.formats[kind], english.formats[kind], ''))) AS body
FROM notices n
LEFT JOIN {{reply_formats}} own ON own.lang = n.lang LEFT JOIN {{reply_formats}} english ON english.lang = 'en'
