-- The 20 newest posts of the default topic, with author names.
WITH u AS (SELECT DISTINCT id, username FROM forum_users)
SELECT p.id, p.title, p.url, p.text_content, u.username
FROM forum_posts p
JOIN forum_topics t ON t.id = p.topic_id
LEFT JOIN u ON u.id = p.user_id
WHERE t.name = 'Daily Talk'
ORDER BY p.id DESC
LIMIT 20
