SELECT *, amount::BIGINT - previous_amount AS change FROM {{member_series}}
QUALIFY updated_date = max(updated_date) OVER (PARTITION BY group_id)
