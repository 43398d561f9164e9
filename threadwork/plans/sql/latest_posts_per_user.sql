-- For every user, their 20 newest posts that have a known topic.
WITH u AS (SELECT DISTINCT id, username FROM forum_users),
ranked AS (
  SELECT p.id, p.title, p.user_id, t.name AS topic_name,
         row_number() OVER (PARTITION BY p.user_id ORDER BY p.id DESC) AS rn
  FROM forum_posts p JOIN forum_topics t ON t.id = p.topic_id
  WHERE p.user_id IN (SELECT id FROM u))
SELECT r.user_id, u.username, r.id, r.title, r.topic_name
FROM ranked r JOIN u ON u.id = r.user_id WHERE r.rn <= 20
