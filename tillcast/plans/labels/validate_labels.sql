WITH calls AS (
    SELECT DISTINCT reply_id, item_ids, IF(try(json_type(reply)) = 'OBJECT', reply, NULL) AS object
    FROM label_replies
), answers AS (
    SELECT reply_id, entry.key AS item_id, arg_max(coalesce(entry.value ->> '$', ''), entry.id) AS answer
    FROM calls, json_each(object) AS entry
    GROUP BY ALL
)
SELECT reply_id, item_id,
       CASE WHEN object IS NULL THEN 'bad_reply'
            WHEN answer IS NULL THEN 'missing'
            WHEN answer IN ('High-Volume Staple', 'Sporadic High-Ticket', 'Highly Volatile',
                            'Slow-Moving Inventory') THEN 'valid'
            ELSE 'invalid_label' END AS outcome,
       IF(outcome = 'valid', answer, 'Unknown') AS llm_archetype
FROM (SELECT reply_id, object, unnest(list_distinct(item_ids)) AS item_id FROM calls)
LEFT JOIN answers USING (reply_id, item_id)
