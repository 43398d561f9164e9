-- Users that no post names as author.
SELECT DISTINCT u.id, u.username
FROM forum_users u
WHERE NOT EXISTS (SELECT 1 FROM forum_posts p WHERE p.user_id = u.id)
