WITH lines AS (
    SELECT group_id, page, pages, slot, rank, messages, view, coalesce(shown_in, g.lang, 'en') AS lang,
           if(view = 'group', concat('[', public_name, '](user:', user_id, ')'),
              regexp_replace(private_name, '([*_\[`])', '\\\1', 'g')) AS label
    FROM {{poster_pages}} LEFT JOIN chat_groups g USING (group_id),
         (VALUES ('group', NULL), ('private', 'it'), ('private', 'en'), ('private', 'pt')) AS views(view, shown_in)
), bodies AS (
    SELECT group_id, view, lang, page, pages,
           string_agg(concat(rank, ') ', label, ': ', replace(format('{:,}', messages), ',',
               CASE WHEN lang IN ('it', 'pt', 'de', 'es') THEN '.' WHEN lang = 'ru' THEN chr(160) ELSE ',' END),
               chr(10)), '' ORDER BY slot) AS posters
    FROM lines GROUP BY ALL
)
SELECT group_id, view, b.lang, page, pages,
       printf(coalesce(own.formats['poster_header'], english.formats['poster_header'], ''),
              regexp_replace(coalesce(username, ''), '([*_\[`])', '\\\1', 'g')) || posters AS body
FROM bodies b LEFT JOIN groups_ref USING (group_id)
LEFT JOIN {{reply_formats}} own ON own.lang = b.lang LEFT JOIN {{reply_formats}} english ON english.lang = 'en'
