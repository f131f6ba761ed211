SELECT DISTINCT update_id, user_id, TRY_CAST(split_part(payload, ':', 3) AS BIGINT) AS group_id,
       TRY_CAST(split_part(payload, ':', 2) AS SMALLINT) AS vote, pressed_at AS vote_date
FROM button_presses
WHERE regexp_full_match(payload, 'rate:[1-5]:-?[0-9]{1,18}')
