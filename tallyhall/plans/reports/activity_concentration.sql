WITH ordered AS (
    SELECT group_id, messages AS n, row_number() OVER w AS place, sum(messages) OVER w AS running,
           count(*) OVER (PARTITION BY group_id) AS posters, sum(messages) OVER (PARTITION BY group_id) AS total
    FROM {{recent_poster_counts}} WINDOW w AS (PARTITION BY group_id ORDER BY messages DESC, user_id)
)
SELECT group_id, posters, total::BIGINT AS messages, max(n) / total AS top_share, median(n) AS median_messages,
       min(place) FILTER (2 * running >= total) AS half_posters,
       sum(n * (posters + 1 - 2 * place)) / (posters * total) AS gini
FROM ordered GROUP BY group_id, posters, total
