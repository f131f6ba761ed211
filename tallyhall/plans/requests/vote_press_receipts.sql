WITH presses AS (
    SELECT * FROM {{star_presses}}
    UNION SELECT update_id, user_id, TRY_CAST(split_part(payload, ':', 3) AS BIGINT), NULL, NULL
    FROM button_presses WHERE regexp_full_match(payload, 'rate:cancel:-?[0-9]{1,18}')
), standing AS (
    SELECT update_id, user_id, group_id, p.vote AS pressed,
           v.vote IS NOT NULL OR count(p.vote) OVER so_far > 1 AS had_voted,
           coalesce(last_value(p.vote IGNORE NULLS) OVER so_far, v.vote) AS vote,
           coalesce(last_value(p.vote_date IGNORE NULLS) OVER so_far, v.vote_date) AS vote_date
    FROM presses p LEFT JOIN votes v USING (user_id, group_id)
    WINDOW so_far AS (PARTITION BY user_id, group_id ORDER BY update_id)
)
SELECT update_id, user_id, group_id,
       CASE WHEN pressed IS NULL THEN 'cancelled' WHEN had_voted THEN 'updated' ELSE 'registered' END AS status,
       vote, vote_date, repeat(chr(11088) || chr(65039), vote) AS stars, title, username
FROM standing LEFT JOIN groups_ref USING (group_id)
