WITH tallies AS (
    SELECT count(*) AS checked, MAP {
        'message_group': count(*) FILTER (group_id NOT IN (SELECT group_id FROM chat_groups)),
        'message_user': count(*) FILTER (user_id NOT IN (SELECT user_id FROM users_ref)),
        'message_future': count(*) FILTER (message_date > TIMESTAMP '2024-01-31')} AS failures
    FROM messages
    UNION ALL
    SELECT count(*), MAP {
        'vote_group': count(*) FILTER (group_id NOT IN (SELECT group_id FROM chat_groups)),
        'vote_range': count(*) FILTER (vote NOT BETWEEN 1 AND 5)}
    FROM votes
    UNION ALL
    SELECT count(*), MAP {
        'sample_group': count(*) FILTER (group_id NOT IN (SELECT group_id FROM chat_groups)),
        'sample_conflict': count(*) FILTER (amounts > 1)}
    FROM (SELECT *, count(DISTINCT amount) OVER (PARTITION BY group_id, updated_date) AS amounts FROM member_counts)
    UNION ALL
    SELECT count(*), MAP {
        'group_names': count(*) FILTER (title IS NULL OR username IS NULL),
        'group_lang': count(*) FILTER (lang IS NULL OR lang NOT IN ('de', 'en', 'es', 'it', 'other', 'pt', 'ru')),
        'group_category': count(*) FILTER (category IS NULL OR NOT regexp_full_match(category, '[a-m]'))}
    FROM chat_groups LEFT JOIN groups_ref USING (group_id)
)
SELECT unnest(map_keys(failures)) AS rule, checked, unnest(map_values(failures)) AS failed FROM tallies
