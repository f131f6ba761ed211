-- The visible groups as the regional lists show them.
SELECT group_id, lang, title, username, nsfw, category, floor(epoch(joined_the_bot))::BIGINT AS joined_epoch,
       TIMESTAMP '2024-01-31' AS cached_at
FROM {{visible_groups}} LEFT JOIN groups_ref USING (group_id)
