-- Direct replies to the first top-level comment of post 1.
WITH u AS (SELECT DISTINCT id, username FROM forum_users)
SELECT c.id, c.post_id, c.text_content, u.username
FROM forum_comments c LEFT JOIN u ON u.id = c.user_id
WHERE c.parent_comment_id = (SELECT min(id) FROM forum_comments
                             WHERE post_id = 1 AND parent_comment_id IS NULL)
ORDER BY c.id
