WITH prompts AS (
    SELECT v.*, coalesce(lang, 'en') AS lang
    FROM {{vote_lookup}} v LEFT JOIN {{private_ingest_stream}} USING (user_id) WHERE status != 'ambiguous'
), templated AS (
    SELECT p.*, map_concat(english.formats, own.formats) AS t, map_concat(english_text.formats, own_text.formats) AS m
    FROM prompts p
    LEFT JOIN {{reply_formats}} own ON own.lang = p.lang
    LEFT JOIN {{reply_formats}} english ON english.lang = 'en'
    LEFT JOIN {{template_formats}} own_text ON own_text.lang = p.lang
    LEFT JOIN {{template_formats}} english_text ON english_text.lang = 'en'
), dated AS (
    SELECT *, printf(t['date'], day(vote_date)::VARCHAR, concat(printf(m['month_' || month(vote_date)])),
                     year(vote_date)::VARCHAR) AS day
    FROM templated
)
SELECT update_id, user_id, status, lang,
       if(status = 'unknown', concat(printf(t['vote_unknown'])),
          concat(printf(t['vote_group'], group_id::VARCHAR, concat(username), concat(title)),
                 if(status = 'open', printf(t['vote_ask']), printf(t['vote_earlier'], stars, concat(day))))) AS body
FROM dated
