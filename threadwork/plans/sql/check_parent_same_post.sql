-- Replies whose parent is missing or on another post.
SELECT DISTINCT 'comments' AS table_name, 'parent_same_post' AS rule, c.id AS row_id
FROM forum_comments c
WHERE c.parent_comment_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM forum_comments p WHERE p.id = c.parent_comment_id AND p.post_id = c.post_id)
