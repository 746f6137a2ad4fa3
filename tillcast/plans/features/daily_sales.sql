-- One row per cell of the sales export, nulls included.
SELECT id, item_id, dept_id, cat_id, store_id, state_id, substr(day_name, 3)::INT AS d, sales
FROM sales_wide UNPIVOT INCLUDE NULLS (sales FOR day_name IN (COLUMNS('^d_[0-9]+$')))
