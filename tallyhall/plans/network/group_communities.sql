WITH RECURSIVE regulars AS (
    SELECT group_id, user_id FROM messages GROUP BY ALL HAVING count(*) >= 20
), links AS (
    SELECT DISTINCT a.group_id AS here, b.group_id AS there FROM regulars a JOIN regulars b USING (user_id)
), reach AS (
    SELECT DISTINCT group_id, group_id AS origin FROM messages
    UNION
    SELECT there, origin FROM reach JOIN links ON here = group_id WHERE origin < there
)
SELECT group_id, (SELECT count(*) FROM regulars r WHERE r.group_id = reach.group_id) AS regulars,
       min(origin) AS community_id, count(*) OVER (PARTITION BY min(origin)) AS community_size
FROM reach GROUP BY group_id
