-- Post 1's three-level comment tree as JSON text.
WITH {tree_ctes}
SELECT coalesce((SELECT CAST(tree AS VARCHAR) FROM l1 WHERE post_id = 1), '[]') AS comment_tree
