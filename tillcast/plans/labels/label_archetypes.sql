-- uses: rehearsed_labels
SELECT item_id, llm_archetype, false AS is_new FROM item_archetypes
UNION ALL
SELECT item_id, coalesce(answer, 'Unknown'), true FROM rehearsed_labels
