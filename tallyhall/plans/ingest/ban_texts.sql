WITH parts AS (
    SELECT *, printf(coalesce(t['datetime'], ''), day(banned_until)::VARCHAR,
                     coalesce(printf(t['month_' || month(banned_until)]), ''), year(banned_until)::VARCHAR,
                     strftime(banned_until, '%H:%M:%S')) AS ending,
           replace(replace(replace(replace(replace(ban_reason,
               '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS reason
    FROM chat_groups JOIN {{group_templates}} USING (group_id)
)
SELECT group_id, banned_until,
       printf(coalesce(t['ban_notice'], ''), ending, coalesce(reason, printf(t['no_reason']), '')) AS notice
FROM parts
