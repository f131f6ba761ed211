SELECT group_id, user_id, row_number() OVER (PARTITION BY group_id ORDER BY messages DESC, user_id) AS position,
       rank() OVER (PARTITION BY group_id ORDER BY messages DESC) AS rank, messages, name
FROM {{recent_poster_counts}} LEFT JOIN users_ref USING (user_id)
QUALIFY position <= 10
