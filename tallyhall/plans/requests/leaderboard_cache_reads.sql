WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY pressed_at, update_id) AS n FROM {{poster_page_presses}}
), replayed AS (
    SELECT update_id, group_id, n, pressed_at, false AS hit, pressed_at AS cached_at FROM requests WHERE n = 1
    UNION ALL
    SELECT r.update_id, r.group_id, r.n, r.pressed_at, r.pressed_at < p.cached_at + INTERVAL 180 SECOND AS is_hit,
           if(is_hit, p.cached_at, r.pressed_at)
    FROM replayed p JOIN requests r ON r.group_id = p.group_id AND r.n = p.n + 1
)
SELECT update_id, group_id, hit, cached_at, if(hit, floor(epoch(pressed_at - cached_at)), 1)::BIGINT AS age_seconds
FROM replayed
