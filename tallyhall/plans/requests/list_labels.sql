-- What stands before and after the figure on a group's line in a regional list.
SELECT group_id,
       concat(if(nsfw, chr(128286), ''), '[',
              translate(if(length(title) > 30, title[:27] || '...', title), '*_[]()`', '+-||||'''),
              '](', username, '): ') AS label,
       if(joined_the_bot > TIMESTAMP '2024-01-24', chr(127381), '') || chr(10) AS ending,
       CASE WHEN lang IN ('it', 'pt', 'de', 'es') THEN '.' WHEN lang = 'ru' THEN chr(160) ELSE ',' END AS thousands
FROM chat_groups LEFT JOIN groups_ref USING (group_id)
WHERE lang IS NOT NULL
