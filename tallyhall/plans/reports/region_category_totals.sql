SELECT ['cell', 'lang', 'category', 'all'][grouping(lang, category) + 1] AS level, lang, category,
       count(*) AS messages, count(DISTINCT group_id) AS group_count, count(DISTINCT user_id) AS posters
FROM messages JOIN {{visible_groups}} USING (group_id)
WHERE message_date > TIMESTAMP '2024-01-24'
GROUP BY CUBE (lang, category) HAVING count(*) > 0
