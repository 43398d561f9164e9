-- For every topic, its 20 newest posts with author names.
WITH u AS (SELECT DISTINCT id, username FROM forum_users),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.topic_id ORDER BY p.id DESC) AS rn
  FROM forum_posts p)
SELECT t.id AS topic_id, t.name AS topic_name, r.id, r.title, r.url, r.text_content, u.username
FROM ranked r JOIN forum_topics t ON t.id = r.topic_id LEFT JOIN u ON u.id = r.user_id
WHERE r.rn <= 20
