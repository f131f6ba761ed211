SELECT user_id, group_id, coalesce(r.vote, v.vote) AS vote, coalesce(r.vote_date, v.vote_date) AS vote_date,
       CASE WHEN v.vote IS NULL THEN 'inserted' WHEN r.vote IS NULL THEN 'kept' ELSE 'updated' END AS effect
FROM votes v
FULL JOIN (SELECT * FROM {{star_presses}}
           QUALIFY row_number() OVER (PARTITION BY user_id, group_id ORDER BY update_id DESC) = 1) r
USING (user_id, group_id)
