SELECT * FROM member_counts
QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY updated_date DESC, amount DESC) = 1
