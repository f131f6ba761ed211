-- Each language's templates as printf formats, in which place {n} is argument n + 1.
SELECT lang, map_from_entries(list((template_key,
       replace(replace(replace(replace(replace(replace(replace(template, '%', '%%'),
           '{0}', '%1$s'), '{1}', '%2$s'), '{2}', '%3$s'), '{3}', '%4$s'), '{4}', '%5$s'), '{5}', '%6$s')))) AS formats
FROM text_templates
GROUP BY lang
