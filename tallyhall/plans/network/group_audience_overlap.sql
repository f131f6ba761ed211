SELECT group_id, other_group_id, shared, jaccard,
       row_number() OVER (PARTITION BY group_id ORDER BY jaccard DESC, shared DESC, other_group_id) AS position
FROM {{audience_pairs}} WHERE shared >= 3
QUALIFY position <= 10
