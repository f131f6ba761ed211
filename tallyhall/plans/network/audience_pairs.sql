WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY group_id) AS posters FROM (SELECT DISTINCT group_id, user_id FROM messages)
)
SELECT a.group_id, b.group_id AS other_group_id, a.posters, b.posters AS other_posters, count(*) AS shared,
       count(*) / (a.posters + b.posters - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.group_id != b.group_id
GROUP BY a.group_id, b.group_id, a.posters, b.posters
