WITH commands AS (
    SELECT DISTINCT update_id, route, m.group_id, m.user_id, sender_status, message_date
    FROM message_updates m JOIN {{update_routing}} USING (update_id) WHERE command = 'grouprank'
), requests AS (
    SELECT update_id, status, l.group_id, coalesce(lang, 'en') AS lang, c.message_date
    FROM commands c JOIN {{group_rank_lookup}} l USING (update_id) LEFT JOIN {{private_ingest_stream}} USING (user_id)
    WHERE route = 'private_command' AND status != 'ambiguous'
    UNION ALL
    SELECT update_id, if(group_id IN (SELECT group_id FROM {{group_ranks}}), 'ranked', 'unranked'), group_id,
           coalesce(lang, 'en'), message_date
    FROM commands LEFT JOIN chat_groups USING (group_id)
    WHERE route = 'group_command' AND sender_status IN ('creator', 'administrator')
), measures AS (
    SELECT group_id, region, average, unnest([1, 2, 3]) AS place,
           unnest([messages_rank, members_rank, votes_rank]) AS rank, unnest([messages, members, votes]) AS amount,
           unnest([TIMESTAMP '2024-01-31', members_at, TIMESTAMP '2024-01-31']) AS computed
    FROM {{group_ranks}}
), styled AS (
    SELECT update_id, m.*, trunc(epoch(message_date - computed)) AS age,
           CASE WHEN age < 60 THEN 1 WHEN age < 3600 THEN 2 ELSE 3 END AS unit,
           CASE WHEN lang IN ('it', 'pt', 'de', 'es') THEN '.' WHEN lang = 'ru' THEN chr(160) ELSE ',' END AS mark,
           map_concat(coalesce((SELECT formats FROM {{template_formats}} WHERE lang = 'en'), MAP {}),
                      coalesce(own.formats, MAP {})) AS t
    FROM requests JOIN measures m USING (group_id) LEFT JOIN {{template_formats}} own USING (lang)
    WHERE rank IS NOT NULL
), standings AS (
    SELECT update_id, string_agg(concat(
               chr([128172, 128101, 11088][place]), ' [', region, '] #', replace(format('{:,}', rank), ',', mark), ': ',
               printf(if(place = 3, printf('%.1f|(%%s)', average), '%s'), replace(format('{:,}', amount), ',', mark)),
               ', ', printf(t[['age_seconds', 'age_minutes', 'age_hours'][unit]],
                            round_even(age / [1, 60, 3600][unit], 0)::BIGINT::VARCHAR),
               chr(10)), '' ORDER BY place) AS text
    FROM styled GROUP BY update_id
)
SELECT update_id, status, group_id, r.lang,
       CASE status WHEN 'ranked' THEN text WHEN 'unranked' THEN chr(8212)
            ELSE concat(printf(map_concat(english.formats, own.formats)['vote_unknown'])) END AS body
FROM requests r
LEFT JOIN standings USING (update_id)
LEFT JOIN {{reply_formats}} own ON own.lang = r.lang
LEFT JOIN {{reply_formats}} english ON english.lang = 'en'
