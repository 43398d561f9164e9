-- The 20 newest comments of the default user.
SELECT c.id, c.post_id, c.text_content
FROM forum_comments c
WHERE c.user_id IN (SELECT id FROM forum_users WHERE username = 'Thread.Warden')
ORDER BY c.id DESC
LIMIT 20
