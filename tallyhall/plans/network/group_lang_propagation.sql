WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY group_id) AS posters, count(*) OVER (PARTITION BY user_id) AS visited
    FROM (SELECT DISTINCT group_id, user_id, lang AS declared FROM messages LEFT JOIN chat_groups USING (group_id))
), gains AS (
    -- Averaging is linear, so a weight is the sum of what each step adds to it.
    SELECT DISTINCT 0 AS step, group_id, declared AS lang, 1::DOUBLE AS gain FROM edges WHERE declared IS NOT NULL
    UNION ALL
    SELECT step + 1, group_id, lang, sum(user_gain / posters)
    FROM (SELECT step, user_id, lang, sum(gain / visited) AS user_gain
          FROM gains JOIN edges USING (group_id) WHERE step < 5 GROUP BY step, user_id, lang)
    JOIN edges USING (user_id) WHERE declared IS NULL GROUP BY step, group_id, lang
)
SELECT group_id, lang, sum(gain) AS weight FROM gains WHERE step > 0 GROUP BY group_id, lang
