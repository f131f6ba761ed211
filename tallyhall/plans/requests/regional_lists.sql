SELECT 'vl' AS code, 'leadervote' AS command, lang, category, rank, group_id FROM {{votes_leaderboard}}
UNION ALL SELECT 'ml', 'leadermessage', lang, category, rank, group_id FROM {{messages_leaderboard}}
UNION ALL SELECT 'mml', 'leadermember', lang, category, rank, group_id FROM {{members_leaderboard}}
