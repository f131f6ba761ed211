WITH ranks AS (
    SELECT date_trunc('week', message_date)::TIMESTAMP AS week_start, group_id, lang, count(*) AS messages,
           rank() OVER (PARTITION BY week_start, lang ORDER BY count(*) DESC) AS rank
    FROM messages JOIN {{visible_groups}} USING (group_id)
    WHERE message_date > week_start GROUP BY week_start, group_id, lang
), streaks AS (
    SELECT week_start, group_id, row_number() OVER (PARTITION BY group_id, run ORDER BY week_start) AS top_streak
    FROM (SELECT *, epoch(week_start) - 604800 * row_number() OVER (PARTITION BY group_id ORDER BY week_start) AS run
          FROM ranks WHERE rank <= 10)
)
SELECT r.*, p.rank AS previous_rank, p.rank - r.rank AS climb, coalesce(top_streak, 0) AS top_streak
FROM ranks r
LEFT JOIN streaks USING (week_start, group_id)
LEFT JOIN ranks p ON p.group_id = r.group_id AND p.week_start = r.week_start - INTERVAL 7 DAY
