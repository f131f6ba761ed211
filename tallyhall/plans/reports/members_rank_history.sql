WITH daily AS (
    SELECT as_of, group_id, lang, amount AS members, updated_date AS sampled_at
    FROM (SELECT *, unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY)) AS as_of
          FROM member_counts)
    JOIN {{visible_groups}} USING (group_id)
    WHERE updated_date <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, group_id ORDER BY updated_date DESC, amount DESC) = 1
)
SELECT *, rank() OVER (PARTITION BY as_of, lang ORDER BY members DESC) AS rank,
       members::BIGINT - lag(members) OVER (PARTITION BY group_id ORDER BY as_of) AS change
FROM daily
