-- Posts linking exactly to the default URL, with author and topic names.
WITH u AS (SELECT DISTINCT id, username FROM forum_users)
SELECT p.id, p.title, u.username, t.name AS topic_name
FROM forum_posts p
JOIN forum_topics t ON t.id = p.topic_id
LEFT JOIN u ON u.id = p.user_id
WHERE p.url = 'https://news.velmar.example/daily'
ORDER BY p.id
