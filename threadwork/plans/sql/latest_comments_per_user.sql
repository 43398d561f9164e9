-- For every user, their 20 newest comments.
WITH u AS (SELECT DISTINCT id, username FROM forum_users),
ranked AS (
  SELECT c.id, c.post_id, c.text_content, c.user_id,
         row_number() OVER (PARTITION BY c.user_id ORDER BY c.id DESC) AS rn
  FROM forum_comments c WHERE c.user_id IN (SELECT id FROM u))
SELECT r.user_id, u.username, r.id, r.post_id, r.text_content
FROM ranked r JOIN u ON u.id = r.user_id WHERE r.rn <= 20
