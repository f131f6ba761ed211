SELECT * FROM service_replies QUALIFY row_number() OVER (PARTITION BY action, group_id ORDER BY reply_id DESC) = 1
