WITH RECURSIVE links AS (
    SELECT a.user_id AS here, b.user_id AS there
    FROM votes a JOIN votes b USING (group_id, vote)
    WHERE a.user_id != b.user_id AND abs(epoch_us(a.vote_date) - epoch_us(b.vote_date)) <= 3600000000
    GROUP BY ALL HAVING count(*) >= 3
), reach AS (
    SELECT DISTINCT here AS user_id, here AS origin FROM links
    UNION
    SELECT there, origin FROM reach JOIN links ON here = user_id WHERE origin < there
)
SELECT user_id, min(origin) AS ring_id, count(*) OVER (PARTITION BY min(origin)) AS ring_size,
       (SELECT count(*) FROM links WHERE here = user_id) AS links
FROM reach GROUP BY user_id
