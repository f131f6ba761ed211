WITH lines AS (
    SELECT *, (row_number() OVER (PARTITION BY board, lang ORDER BY rank, group_id) + 9) // 10 AS page
    FROM (SELECT 'messages' AS board, lang, rank, group_id, messages AS figure FROM {{messages_leaderboard}}
          UNION ALL SELECT 'members', lang, rank, group_id, members FROM {{members_leaderboard}})
    JOIN {{list_labels}} USING (group_id)
)
SELECT board, lang, page, max(page) OVER (PARTITION BY board, lang) AS pages,
       string_agg(concat(rank, ') ', label, replace(format('{:,}', figure), ',', thousands), ending), ''
                  ORDER BY rank, group_id) AS body
FROM lines GROUP BY board, lang, page
