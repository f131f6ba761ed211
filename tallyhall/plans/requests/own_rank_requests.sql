WITH requests AS (
    SELECT DISTINCT update_id, group_id, coalesce(sender_status IN ('creator', 'administrator'), false) AS is_admin
    FROM message_updates
    WHERE command = 'grouprank' AND chat_type = 'group'
      AND group_id IS NOT NULL AND user_id IS NOT NULL AND group_username IS NOT NULL
), records AS (
    SELECT *, true AS is_admin, 'ranked' AS standing, trunc(epoch(TIMESTAMP '2024-01-31' - members_at)) AS age,
           CASE WHEN age < 60 THEN 1 WHEN age < 3600 THEN 2 ELSE 3 END AS unit
    FROM {{group_ranks}} JOIN {{group_templates}} USING (group_id)
)
SELECT update_id, group_id, coalesce(standing, if(is_admin, 'unranked', 'not_an_admin')) AS status, region,
       messages, messages_rank, members, members_rank, votes, votes_rank, average,
       printf(coalesce(t[['age_seconds', 'age_minutes', 'age_hours'][unit]], ''),
              round_even(age / [1, 60, 3600][unit], 0)::BIGINT::VARCHAR) AS members_age
FROM requests LEFT JOIN records USING (group_id, is_admin)
