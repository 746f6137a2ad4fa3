-- Per leaf, the tests on the way to it. The first, which every row passes, covers trees without splits.
-- uses: tree_nodes
WITH RECURSIVE ancestry AS (
    SELECT run_id, base_score, tree, node AS leaf, leaf_value, node,
           'item_id' AS feature, NULL::DOUBLE AS threshold, []::VARCHAR[] AS categories, false AS goes_left
    FROM tree_nodes
    WHERE tree_nodes.feature IS NULL
    UNION ALL
    SELECT child.run_id, child.base_score, child.tree, child.leaf, child.leaf_value, parent.node,
           parent.feature, parent.threshold, parent.categories, parent.left_node = child.node
    FROM ancestry AS child JOIN tree_nodes AS parent USING (run_id, tree)
    WHERE child.node IN (parent.left_node, parent.right_node)
)
SELECT * EXCLUDE (node) FROM ancestry
