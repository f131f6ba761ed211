-- Distinct updates; `barred` if one brings the bot into a group that is banned at the time.
SELECT u.*, coalesce(list_contains(u.new_member_ids, 900001) AND g.banned_until >= u.message_date, false) AS barred
FROM (SELECT DISTINCT * FROM message_updates) u
LEFT JOIN chat_groups g USING (group_id)
