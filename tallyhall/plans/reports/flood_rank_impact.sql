SELECT group_id, lang, count(*) AS received, count(*) FILTER (verdict = 'kept') AS kept,
       count(DISTINCT user_id) FILTER (verdict != 'kept') AS flooders,
       rank() OVER (PARTITION BY lang ORDER BY received DESC) AS received_rank,
       rank() OVER (PARTITION BY lang ORDER BY kept DESC) AS kept_rank
FROM {{flood_filter}} JOIN {{visible_groups}} USING (group_id)
GROUP BY group_id, lang
