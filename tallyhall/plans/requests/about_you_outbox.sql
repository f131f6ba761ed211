WITH requests AS (
    SELECT update_id, user_id, coalesce(u.lang, 'en') AS lang,
           trunc(epoch(p.message_date - TIMESTAMP '2024-01-31')) AS age,
           CASE WHEN age < 60 THEN 1 WHEN age < 3600 THEN 2 ELSE 3 END AS unit
    FROM {{private_updates}} p LEFT JOIN {{private_ingest_stream}} u USING (user_id)
    WHERE command = 'aboutyou' OR (command = 'start' AND args[1] = 'aboutyou')
), styled AS (
    SELECT r.*, group_id, username, group_messages,
           map_concat(coalesce((SELECT formats FROM {{template_formats}} WHERE lang = 'en'), MAP {}),
                      coalesce(own.formats, MAP {})) AS t,
           CASE WHEN r.lang IN ('it', 'pt', 'de', 'es') THEN '.' WHEN r.lang = 'ru' THEN chr(160) ELSE ',' END AS mark,
           [replace(format('{:,}', n), ',', mark)
            FOR n IN [messages, group_count, world_rank, group_messages, group_rank]] AS n
    FROM requests r
    LEFT JOIN {{user_week_stats}} s USING (user_id)
    LEFT JOIN {{template_formats}} own ON own.lang = r.lang
), texts AS (
    SELECT update_id, user_id, lang,
           if(count(group_id) = 0, chr(8212) || chr(10),
              string_agg(printf(coalesce(t['user_line'], ''), n[4], coalesce(username, ''), n[5]), ''
                         ORDER BY group_messages DESC, group_id)
              || chr(10) || any_value(printf(coalesce(t['user_total'], ''), n[1], n[2], n[3])))
           || chr(10)
           || any_value(printf(coalesce(t[['age_seconds', 'age_minutes', 'age_hours'][unit]], ''),
                               round_even(age / [1, 60, 3600][unit], 0)::BIGINT::VARCHAR)) AS text
    FROM styled GROUP BY update_id, user_id, lang
)
SELECT update_id, (start // 4096 + 1)::INT AS chunk_no, user_id, lang, substr(text, start + 1, 4096) AS body
FROM (SELECT *, unnest(range(0, length(text), 4096)) AS start FROM texts)
