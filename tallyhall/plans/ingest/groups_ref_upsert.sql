SELECT group_id, title, username, message_date
FROM (SELECT * FROM groups_ref
      UNION ALL BY NAME
      SELECT group_id, group_title AS title, group_username AS username, message_date, update_id
      FROM {{admitted_updates}})
QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY update_id DESC NULLS LAST) = 1
