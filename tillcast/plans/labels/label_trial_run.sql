-- uses: rehearsed_labels
SELECT item_id, batch_no, coalesce(answer, 'Unknown') AS llm_archetype FROM rehearsed_labels WHERE batch_no < 6
