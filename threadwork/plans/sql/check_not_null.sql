-- Rows holding NULL in a required column.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'username_not_null' AS rule, id AS row_id FROM forum_users WHERE username IS NULL
  UNION ALL SELECT 'topics', 'name_not_null', id FROM forum_topics WHERE name IS NULL
  UNION ALL SELECT 'posts', 'topic_id_not_null', id FROM forum_posts WHERE topic_id IS NULL
  UNION ALL SELECT 'posts', 'title_not_null', id FROM forum_posts WHERE title IS NULL
  UNION ALL SELECT 'comments', 'post_id_not_null', id FROM forum_comments WHERE post_id IS NULL
  UNION ALL SELECT 'comments', 'text_content_not_null', id FROM forum_comments WHERE text_content IS NULL
  UNION ALL SELECT 'votes', 'post_id_not_null', id FROM forum_votes WHERE post_id IS NULL
  UNION ALL SELECT 'votes', 'vote_not_null', id FROM forum_votes WHERE vote IS NULL)
