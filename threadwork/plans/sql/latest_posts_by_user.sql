-- The 20 newest posts of the default user that have a known topic.
SELECT p.id, p.title, t.name AS topic_name
FROM forum_posts p
JOIN forum_topics t ON t.id = p.topic_id
WHERE p.user_id IN (SELECT id FROM forum_users WHERE username = 'Thread.Warden')
ORDER BY p.id DESC
LIMIT 20
