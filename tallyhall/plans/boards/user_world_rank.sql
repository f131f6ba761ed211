SELECT *, rank() OVER (ORDER BY messages DESC, group_count DESC) AS shared_rank,
       dense_rank() OVER (ORDER BY messages DESC, group_count DESC) AS dense_rank,
       row_number() OVER (ORDER BY messages DESC, group_count DESC, user_id DESC) AS world_rank
FROM (SELECT user_id, count(*) AS messages, count(DISTINCT group_id) AS group_count
      FROM messages WHERE message_date > TIMESTAMP '2024-01-29' GROUP BY user_id)
