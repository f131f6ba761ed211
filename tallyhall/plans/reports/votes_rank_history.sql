WITH totals AS (
    SELECT as_of, group_id, lang, count(*) AS votes, sum(vote) AS total,
           sum(count(*)) OVER (PARTITION BY as_of, lang) AS n, sum(sum(vote)) OVER (PARTITION BY as_of, lang) AS s
    FROM (SELECT *, unnest(generate_series(TIMESTAMP '2023-11-06', TIMESTAMP '2024-01-29', INTERVAL 7 DAY)) AS as_of
          FROM votes)
    JOIN {{visible_groups}} USING (group_id)
    WHERE vote_date <= as_of GROUP BY as_of, group_id, lang
)
SELECT as_of, group_id, lang, votes,
       CASE WHEN lang IS NOT NULL THEN (total * n + 10 * s) / ((votes + 10) * n) END AS score,
       rank() OVER (PARTITION BY as_of, lang ORDER BY score DESC) AS rank
FROM totals WHERE votes >= 10
