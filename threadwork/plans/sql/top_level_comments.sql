-- Post 1's comments without parent, newest first.
WITH u AS (SELECT DISTINCT id, username FROM forum_users)
SELECT c.id, c.text_content, u.username
FROM forum_comments c LEFT JOIN u ON u.id = c.user_id
WHERE c.post_id = 1 AND c.parent_comment_id IS NULL
ORDER BY c.id DESC
