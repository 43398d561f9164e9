-- Topics with no post.
SELECT t.id, t.name FROM forum_topics t
WHERE NOT EXISTS (SELECT 1 FROM forum_posts p WHERE p.topic_id = t.id)
