-- The ids and codes from the root down, for every category that has a root.
WITH RECURSIVE descent(category_id, ids, codes) AS (
    SELECT category_id, [category_id], [category_code] FROM mall_categories WHERE parent_category_id IS NULL
    UNION ALL
    SELECT child.category_id, list_append(ids, child.category_id), list_append(codes, category_code)
    FROM descent JOIN mall_categories child ON parent_category_id = descent.category_id
)
SELECT * FROM descent
