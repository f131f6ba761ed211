SELECT group_id, other_group_id, posters, other_posters, jaccard AS similarity
FROM {{audience_pairs}}
WHERE group_id < other_group_id AND least(posters, other_posters) >= 5 AND jaccard >= 0.3
