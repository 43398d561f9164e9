-- Every legacy post and comment with its new id in the forum that has content already.
WITH {legacy_ctes},
known_users AS (SELECT username, min(id) AS id FROM forum_users WHERE username IN (SELECT username FROM users) GROUP BY ALL),
all_users AS (
  SELECT username, id FROM known_users
  UNION ALL SELECT username, (SELECT max(id) FROM forum_users) + row_number() OVER (ORDER BY username)
  FROM users WHERE username NOT IN (SELECT username FROM known_users)),
known_topics AS (SELECT name, min(id) AS id FROM forum_topics WHERE name IN (SELECT name FROM topics) GROUP BY ALL),
all_topics AS (
  SELECT name, id FROM known_topics
  UNION ALL SELECT name, (SELECT max(id) FROM forum_topics) + row_number() OVER (ORDER BY name)
  FROM topics WHERE name NOT IN (SELECT name FROM known_topics)),
new_posts AS (
  SELECT p.id AS legacy_id, (SELECT max(id) FROM forum_posts) + row_number() OVER (ORDER BY p.id) AS id,
         t2.id AS topic_id, u2.id AS user_id
  FROM posts p JOIN topics t ON t.id = p.topic_id JOIN all_topics t2 ON t2.name = t.name
  LEFT JOIN users u ON u.id = p.user_id LEFT JOIN all_users u2 ON u2.username = u.username)
SELECT 'posts' AS table_name, legacy_id, id, CAST(NULL AS BIGINT) AS post_id, topic_id, user_id FROM new_posts
UNION ALL
SELECT 'comments', c.id, (SELECT max(id) FROM forum_comments) + row_number() OVER (ORDER BY c.id), n.id, NULL, u2.id
FROM comments c JOIN new_posts n ON n.legacy_id = c.post_id
LEFT JOIN users u ON u.id = c.user_id LEFT JOIN all_users u2 ON u2.username = u.username
