WITH good AS (
    SELECT poll_id, doc FROM (SELECT poll_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM poll_responses)
    WHERE json_extract(doc, '$.ok')::VARCHAR = 'true' AND json_type(doc, '$.result') = 'ARRAY'
), elements AS (
    SELECT poll_id, unnest(items) AS e, generate_subscripts(items, 1) AS position
    FROM (SELECT poll_id, json_extract(doc, '$.result[*]') AS items FROM good)
), numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(n::VARCHAR, '-?[0-9]+') THEN TRY_CAST(n::VARCHAR AS BIGINT) END
               FOR n IN json_extract(e, ['$.update_id', '$.message.message_id', '$.message.date', '$.message.chat.id',
                                         '$.message.from.id', '$.callback_query.from.id'])] AS n
    FROM elements
), kinds AS (
    SELECT *, list_count(n[2:5]) = 4 AS is_message FROM numbers
)
SELECT n[1] AS update_id, poll_id,
       CASE WHEN is_message THEN 'message' ELSE 'button' END AS kind,
       CASE WHEN is_message THEN n[5] ELSE n[6] END AS user_id,
       CASE WHEN is_message THEN n[4] END AS chat_id,
       CASE WHEN is_message THEN json_extract_string(e, '$.message.chat.type') END AS chat_type,
       CASE WHEN is_message THEN n[2] END AS msg_id,
       CASE WHEN is_message THEN make_timestamp(n[3] * 1000000) END AS message_date,
       json_extract_string(e, CASE WHEN is_message THEN '$.message.text' ELSE '$.callback_query.data' END) AS content
FROM kinds
WHERE n[1] IS NOT NULL AND (is_message OR n[6] IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY n[1] ORDER BY poll_id, position) = 1
