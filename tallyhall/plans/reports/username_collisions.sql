SELECT group_id, lower(username) AS handle, count(*) OVER (PARTITION BY handle) AS claimants,
       row_number() OVER (PARTITION BY handle ORDER BY message_date DESC NULLS LAST, group_id) = 1 AS is_latest
FROM groups_ref WHERE username IS NOT NULL
QUALIFY claimants > 1
