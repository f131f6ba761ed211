SELECT *, rank() OVER (PARTITION BY lang ORDER BY average DESC, votes DESC) AS rank
FROM (SELECT group_id, lang, count(*) AS votes, round(10 * sum(vote) / count(*))::BIGINT / 10 AS average
      FROM votes JOIN {{visible_groups}} USING (group_id)
      WHERE vote_date <= TIMESTAMP '2024-01-24' GROUP BY group_id, lang HAVING count(*) >= 10)
