WITH lines AS (
    SELECT *, (row_number() OVER (PARTITION BY lang ORDER BY rank, group_id) + 9) // 10 AS page
    FROM {{votes_leaderboard}} JOIN {{list_labels}} USING (group_id)
)
SELECT 'votes' AS board, lang, page, max(page) OVER (PARTITION BY lang) AS pages,
       string_agg(concat(rank, ') ', label, printf('%.1f', average), chr(11088), chr(65039), '|',
                         replace(format('{:,}', votes), ',', thousands), ending), '' ORDER BY rank, group_id) AS body
FROM lines GROUP BY lang, page
