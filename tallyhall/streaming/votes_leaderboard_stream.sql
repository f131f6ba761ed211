WITH totals AS (
    SELECT group_id, lang, count(*) AS votes, sum(vote)::BIGINT AS vote_sum,
           sum(count(*)) OVER (PARTITION BY lang) AS n, sum(sum(vote)) OVER (PARTITION BY lang) AS s
    FROM {{votes_upsert}} JOIN {{visible_groups}} USING (group_id) GROUP BY group_id, lang
)
SELECT group_id, lang, votes, vote_sum,
       CASE WHEN lang IS NOT NULL THEN (vote_sum * n + 10 * s) / ((votes + 10) * n) END AS score,
       rank() OVER (PARTITION BY lang ORDER BY score DESC) AS rank
FROM totals WHERE votes >= 10
