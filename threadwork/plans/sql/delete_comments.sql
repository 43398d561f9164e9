-- Comments removed by the comment delete requests, with same-post replies at any depth.
WITH RECURSIVE g(id, post_id) AS (
  SELECT id, post_id FROM forum_comments
  WHERE id IN (SELECT entity_id FROM delete_requests WHERE entity = 'comment')
  UNION
  SELECT c.id, c.post_id FROM forum_comments c JOIN g ON c.parent_comment_id = g.id AND c.post_id = g.post_id)
SELECT DISTINCT 'comments' AS table_name, id, 'removed' AS change FROM g
