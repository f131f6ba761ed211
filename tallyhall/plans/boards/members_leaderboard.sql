SELECT g.*, amount AS members, rank() OVER (PARTITION BY lang ORDER BY amount DESC) AS rank
FROM {{latest_samples}} JOIN {{listed_groups}} g USING (group_id)
