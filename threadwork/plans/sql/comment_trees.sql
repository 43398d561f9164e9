-- Every post's three-level comment tree as JSON text.
WITH {tree_ctes}
SELECT p.id AS post_id, coalesce(CAST(l1.tree AS VARCHAR), '[]') AS comment_tree
FROM forum_posts p LEFT JOIN l1 ON l1.post_id = p.id
