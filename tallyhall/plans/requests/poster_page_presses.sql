SELECT DISTINCT update_id, pressed_at, group_id IS NULL AS in_private,
       TRY_CAST(split_part(payload, ':', 2) AS BIGINT) AS asked,
       TRY_CAST(split_part(payload, ':', 4) AS BIGINT) AS group_id
FROM button_presses
WHERE regexp_full_match(payload, 'lbpage:[0-9]{1,9}:igl:-?[0-9]{1,18}') AND asked > 0
