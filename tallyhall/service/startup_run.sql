WITH kept_messages AS (SELECT * FROM messages WHERE message_date >= TIMESTAMP '2023-12-31'),
     kept_samples AS (SELECT * FROM member_counts WHERE updated_date >= TIMESTAMP '2023-12-31')
SELECT *, TIMESTAMP '2024-01-31' AS as_of FROM (
    WITH messages AS (SELECT * FROM kept_messages), member_counts AS (SELECT * FROM kept_samples)
    SELECT 'votes_leaderboard' AS job, count(*) AS row_count, count(DISTINCT group_id) AS group_count
    FROM {{votes_leaderboard}}
    UNION ALL SELECT 'messages_leaderboard', count(*), count(DISTINCT group_id) FROM {{messages_leaderboard}}
    UNION ALL SELECT 'members_leaderboard', count(*), count(DISTINCT group_id) FROM {{members_leaderboard}}
    UNION ALL SELECT 'group_ranks', count(*), count(DISTINCT group_id) FROM {{group_ranks}}
    UNION ALL SELECT 'user_week_stats', count(*), count(DISTINCT group_id) FROM {{user_week_stats}}
    UNION ALL SELECT 'member_sampling_run', count(*), count(DISTINCT group_id) FROM {{member_sampling_run}}
    UNION ALL SELECT 'inactive_group_sweep', count(*), count(DISTINCT group_id) FROM {{inactive_group_sweep}}
)
