WITH sightings AS (
    SELECT DISTINCT update_id, group_id, message_date, group_title AS title, group_username AS username
    FROM message_updates WHERE chat_type = 'group' AND group_id IS NOT NULL
), changes AS (
    SELECT *, row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w
              OR username IS DISTINCT FROM lag(username) OVER w AS is_change
    FROM sightings WINDOW w AS (PARTITION BY group_id ORDER BY message_date, update_id)
), versions AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY group_id ORDER BY message_date, update_id) AS version
    FROM changes
)
SELECT group_id, version, title, username, min(message_date) AS valid_from,
       lead(min(message_date)) OVER (PARTITION BY group_id ORDER BY version) AS valid_to, count(*) AS updates
FROM versions GROUP BY group_id, version, title, username
