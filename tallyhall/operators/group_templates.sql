-- Each group's templates as one map of printf formats, the English ones filling the gaps.
SELECT group_id,
       map_concat(coalesce((SELECT formats FROM {{template_formats}} WHERE lang = 'en'), MAP {}),
                  coalesce(own.formats, MAP {})) AS t
FROM chat_groups LEFT JOIN {{template_formats}} own USING (lang)
