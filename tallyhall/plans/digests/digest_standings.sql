WITH visible AS {{visible_groups}}, talk AS (
    SELECT group_id, if(message_date > TIMESTAMP '2024-01-24', 'new', 'old') AS period, lang,
           count(*) AS messages, count(DISTINCT user_id) AS active
    FROM messages JOIN visible USING (group_id) WHERE message_date >= TIMESTAMP '2024-01-17' GROUP BY ALL
), samples AS (
    SELECT * FROM (SELECT *, unnest(['old', 'new']) AS period FROM member_counts) JOIN visible USING (group_id)
    WHERE period = 'new' OR updated_date <= TIMESTAMP '2024-01-24'
    QUALIFY row_number() OVER (PARTITION BY group_id, period ORDER BY updated_date DESC, amount DESC) = 1
), totals AS (
    SELECT group_id, lang, period, count(*) AS votes, sum(vote) AS total,
           sum(count(*)) OVER (PARTITION BY lang, period) AS n, sum(sum(vote)) OVER (PARTITION BY lang, period) AS s
    FROM (SELECT *, unnest(['old', 'new']) AS period FROM votes) JOIN visible USING (group_id)
    WHERE period = 'new' OR vote_date <= TIMESTAMP '2024-01-24' GROUP BY group_id, lang, period
), measured AS (
    SELECT group_id, 'messages' AS measure, period, lang, messages AS value, NULL AS average, messages AS score
    FROM talk
    UNION ALL SELECT group_id, 'active', period, lang, active, NULL, active FROM talk
    UNION ALL SELECT group_id, 'members', period, lang, amount, NULL, amount FROM samples
    UNION ALL SELECT group_id, 'votes', period, lang, votes, round(10 * total / votes)::BIGINT / 10,
                     CASE WHEN lang IS NOT NULL THEN (total * n + 10 * s) / ((votes + 10) * n) END
              FROM totals WHERE votes >= 10
)
SELECT * EXCLUDE (score), rank() OVER (PARTITION BY measure, period, lang ORDER BY score DESC) AS rank FROM measured
