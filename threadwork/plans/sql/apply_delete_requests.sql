-- Every row removed or cleared by all delete requests.
WITH {delete_ctes}
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, id, 'removed' AS change FROM gone_users
  UNION ALL SELECT 'topics', id, 'removed' FROM gone_topics
  UNION ALL SELECT 'posts', id, 'removed' FROM gone_posts
  UNION ALL SELECT 'comments', id, 'removed' FROM gone_comments
  UNION ALL SELECT 'votes', id, 'removed' FROM gone_votes
  UNION ALL SELECT 'topics', id, 'user_cleared' FROM forum_topics
    WHERE creator_user_id IN (SELECT id FROM gone_users) AND id NOT IN (SELECT id FROM gone_topics)
  UNION ALL SELECT 'posts', id, 'user_cleared' FROM forum_posts
    WHERE user_id IN (SELECT id FROM gone_users) AND id NOT IN (SELECT id FROM gone_posts)
  UNION ALL SELECT 'comments', id, 'user_cleared' FROM forum_comments
    WHERE user_id IN (SELECT id FROM gone_users) AND id NOT IN (SELECT id FROM gone_comments)
  UNION ALL SELECT 'votes', id, 'user_cleared' FROM forum_votes
    WHERE user_id IN (SELECT id FROM gone_users) AND id NOT IN (SELECT id FROM gone_votes))
