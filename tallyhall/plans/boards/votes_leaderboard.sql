WITH totals AS (
    SELECT *, sum(votes) OVER (PARTITION BY lang) AS n, sum(total) OVER (PARTITION BY lang) AS s
    FROM (SELECT group_id, count(*) AS votes, sum(vote) AS total FROM votes GROUP BY group_id)
    JOIN {{listed_groups}} USING (group_id)
), scored AS (
    SELECT * EXCLUDE (n, s, total), sign(total) * ((20 * abs(total) + votes) // (2 * votes)) / 10 AS average,
           CASE WHEN lang IS NOT NULL THEN (total * n + 10 * s) / ((votes + 10) * n) END AS score
    FROM totals WHERE votes >= 10
)
SELECT *, rank() OVER (PARTITION BY lang ORDER BY score DESC) AS rank FROM scored
