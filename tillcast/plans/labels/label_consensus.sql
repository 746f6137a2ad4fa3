-- uses: validate_labels
WITH leaders AS (
    SELECT item_id, llm_archetype AS leader, count(*) AS votes
    FROM validate_labels
    WHERE outcome = 'valid'
    GROUP BY item_id, leader
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY votes DESC, leader) = 1
)
SELECT item_id, asked, valid_votes, coalesce(leader, 'Unknown') AS majority_label,
       votes / valid_votes AS agreement, majority_label = llm_archetype AS matches_saved
FROM (
    SELECT item_id, count(*) AS asked, count(*) FILTER (outcome = 'valid') AS valid_votes
    FROM validate_labels
    GROUP BY item_id
)
LEFT JOIN leaders USING (item_id)
LEFT JOIN item_archetypes USING (item_id)
