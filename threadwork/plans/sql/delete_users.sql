-- Rows removed or cleared by the user delete requests.
WITH gone AS (SELECT DISTINCT id FROM forum_users
              WHERE id IN (SELECT entity_id FROM delete_requests WHERE entity = 'user'))
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, id, 'removed' AS change FROM gone
  UNION ALL SELECT 'topics', id, 'user_cleared' FROM forum_topics WHERE creator_user_id IN (SELECT id FROM gone)
  UNION ALL SELECT 'posts', id, 'user_cleared' FROM forum_posts WHERE user_id IN (SELECT id FROM gone)
  UNION ALL SELECT 'comments', id, 'user_cleared' FROM forum_comments WHERE user_id IN (SELECT id FROM gone)
  UNION ALL SELECT 'votes', id, 'user_cleared' FROM forum_votes WHERE user_id IN (SELECT id FROM gone))
