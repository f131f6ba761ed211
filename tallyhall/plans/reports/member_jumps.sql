SELECT j.*, count(user_id) AS messages, count(DISTINCT user_id) AS posters
FROM {{member_series}} j
LEFT JOIN messages m ON m.group_id = j.group_id AND message_date > previous_date AND message_date <= updated_date
WHERE amount::BIGINT - previous_amount >= greatest(20, previous_amount / 2)
GROUP BY ALL
