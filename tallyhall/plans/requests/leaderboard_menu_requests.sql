WITH requests AS (
    SELECT DISTINCT update_id, string_split(payload, ':') AS p FROM button_presses
    WHERE len(p) IN (3, 4) AND p[1] = 'leaderboard_by' AND p[2] IN ('vl', 'ml', 'mml')
)
SELECT update_id, (count(group_id) OVER (PARTITION BY update_id ORDER BY rank, group_id))::INT AS slot,
       MAP {'vl': 'votes', 'ml': 'messages', 'mml': 'members'}[p[2]] AS board,
       MAP {'de': '🇩🇪', 'en': '🌎', 'es': '🇪🇸', 'it': '🇮🇹', 'other': '', 'pt': '🇧🇷/🇵🇹', 'ru': '🇷🇺'}[p[3]] AS flag,
       (count(group_id) OVER (PARTITION BY update_id) + 9) // 10 AS pages, group_id, rank
FROM requests
LEFT JOIN {{regional_lists}} ON code = p[2] AND lang = p[3] AND (coalesce(p[4], '') = '' OR category = p[4])
QUALIFY slot <= 10
