WITH openings AS (
    SELECT update_id, user_id, TRY_CAST(args[1][5:] AS BIGINT) AS group_id, message_date AS opened_at
    FROM {{private_updates}} WHERE command = 'start' AND regexp_full_match(lower(args[1]), 'vote-?[0-9]{1,18}')
)
SELECT o.*, vote, vote_date AS voted_at
FROM openings o
LEFT JOIN {{star_presses}} r ON r.user_id = o.user_id AND r.group_id = o.group_id
                            AND vote_date BETWEEN opened_at AND opened_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY o.update_id ORDER BY vote_date, r.update_id) = 1
