WITH speakers AS (
    SELECT DISTINCT group_id, user_id, lower(split_part(tg_lang, '-', 1)) AS tag,
           if(tag IN ('de', 'en', 'es', 'it', 'pt', 'ru'), tag, 'other') AS main_lang
    FROM messages JOIN users_ref USING (user_id) WHERE tg_lang IS NOT NULL
), majorities AS (
    SELECT group_id, main_lang, count(*) AS n, (sum(n) OVER (PARTITION BY group_id))::BIGINT AS posters
    FROM speakers GROUP BY group_id, main_lang
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY n DESC, main_lang) = 1
)
SELECT group_id, lang, posters, main_lang, n / posters AS main_share,
       lang IS NOT NULL AND lang != main_lang AND 2 * n > posters AS mismatch
FROM majorities JOIN chat_groups USING (group_id) WHERE posters >= 10
