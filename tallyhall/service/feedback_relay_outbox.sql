WITH events AS (
    SELECT update_id, u.user_id, text, if(allowed, 'allowed', 'refused') AS event
    FROM {{private_updates}} u JOIN {{feedback_rate_limit_stream}} USING (update_id)
    UNION ALL
    SELECT update_id, forward_user_id, text, 'answer'
    FROM {{private_updates}} ANTI JOIN {{feedback_rate_limit_stream}} USING (update_id)
    WHERE user_id = 100001 AND reply_user_id IN (900001, 100001) AND forward_user_id IS NOT NULL
), parts AS (
    SELECT update_id, part, kind, user_id, if(to_owner, 100001, user_id) AS recipient_id, text
    FROM events JOIN (VALUES
        ('allowed', 1, 'feedback', true), ('allowed', 2, 'feedback_tag', true),
        ('allowed', 3, 'feedback_thanks', false), ('refused', 1, 'feedback_refused', false),
        ('answer', 1, 'answer', false), ('answer', 2, 'answer_note', false), ('answer', 3, 'answer_receipt', true)
    ) AS kinds(event, part, kind, to_owner) USING (event)
)
SELECT update_id, part, kind, p.user_id, recipient_id,
       if(kind IN ('feedback', 'answer'), text,
          printf(coalesce(own.formats[kind], english.formats[kind], ''), p.user_id::VARCHAR)) AS body
FROM parts p LEFT JOIN {{private_ingest_stream}} r ON r.user_id = recipient_id
LEFT JOIN {{reply_formats}} own ON own.lang = r.lang LEFT JOIN {{reply_formats}} english ON english.lang = 'en'
