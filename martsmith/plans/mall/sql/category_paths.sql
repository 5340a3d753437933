-- Each category's place in the tree.
-- uses: category_lineages
SELECT category_id, parent_category_id, category_code, array_to_string(codes, '.') AS category_path,
       len(ids)::INT AS depth, ids[1] AS root_id
FROM mall_categories LEFT JOIN category_lineages USING (category_id)
