-- Rows sharing a non-NULL unique key with another row.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'username_unique' AS rule, id AS row_id FROM forum_users
   WHERE username IN (SELECT username FROM forum_users WHERE username IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'topics', 'name_unique', id FROM forum_topics
   WHERE name IN (SELECT name FROM forum_topics WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'comments', 'id_post_id_unique', id FROM forum_comments
   WHERE (id, post_id) IN (SELECT (id, post_id) FROM forum_comments WHERE id IS NOT NULL AND post_id IS NOT NULL
                           GROUP BY id, post_id HAVING count(*) > 1)
  UNION ALL SELECT 'votes', 'user_id_post_id_unique', v.id FROM forum_votes v
   JOIN (SELECT user_id, post_id FROM forum_votes WHERE user_id IS NOT NULL AND post_id IS NOT NULL
         GROUP BY 1, 2 HAVING count(*) > 1) d ON d.user_id = v.user_id AND d.post_id = v.post_id)
