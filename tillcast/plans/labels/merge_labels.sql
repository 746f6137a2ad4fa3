-- uses: validate_labels
SELECT item_id, llm_archetype, NULL::BIGINT AS reply_id FROM item_archetypes
UNION ALL
SELECT item_id, llm_archetype, reply_id
FROM validate_labels JOIN label_replies USING (reply_id)
WHERE item_id NOT IN (SELECT item_id FROM item_archetypes)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY replied_at, reply_id) = 1
