-- Rows whose non-NULL reference names no parent row.
SELECT DISTINCT * FROM (
  SELECT 'topics' AS table_name, 'creator_user_id_fk' AS rule, id AS row_id FROM forum_topics
   WHERE creator_user_id IS NOT NULL AND creator_user_id NOT IN (SELECT id FROM forum_users WHERE id IS NOT NULL)
  UNION ALL SELECT 'posts', 'topic_id_fk', id FROM forum_posts
   WHERE topic_id IS NOT NULL AND topic_id NOT IN (SELECT id FROM forum_topics WHERE id IS NOT NULL)
  UNION ALL SELECT 'posts', 'user_id_fk', id FROM forum_posts
   WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM forum_users WHERE id IS NOT NULL)
  UNION ALL SELECT 'comments', 'post_id_fk', id FROM forum_comments
   WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT id FROM forum_posts WHERE id IS NOT NULL)
  UNION ALL SELECT 'comments', 'user_id_fk', id FROM forum_comments
   WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM forum_users WHERE id IS NOT NULL)
  UNION ALL SELECT 'votes', 'post_id_fk', id FROM forum_votes
   WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT id FROM forum_posts WHERE id IS NOT NULL)
  UNION ALL SELECT 'votes', 'user_id_fk', id FROM forum_votes
   WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM forum_users WHERE id IS NOT NULL))
