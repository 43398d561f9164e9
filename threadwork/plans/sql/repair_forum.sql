-- Every row that is removed, or loses its user, when the tables are brought under all rules.
WITH u0 AS (
  SELECT id, username FROM forum_users
  WHERE trim(username, ' ') <> '' AND length(rtrim(username, ' ')) <= 25),
u AS (SELECT min(id) AS id FROM u0 GROUP BY username),
t0 AS (
  SELECT id, name, creator_user_id FROM forum_topics
  WHERE trim(name, ' ') <> '' AND length(rtrim(name, ' ')) <= 30
    AND coalesce(length(rtrim(description, ' ')) <= 500, true)),
t AS (SELECT id, creator_user_id AS user_id FROM t0 WHERE id IN (SELECT min(id) FROM t0 GROUP BY name)),
p AS (
  SELECT id, user_id FROM forum_posts
  WHERE trim(title, ' ') <> '' AND length(rtrim(title, ' ')) <= 150
    AND (url IS NULL) <> (text_content IS NULL)
    AND coalesce(trim(url, ' ') <> '' AND length(rtrim(url, ' ')) <= 4000, true)
    AND coalesce(trim(text_content, ' ') <> '', true)
    AND topic_id IN (SELECT id FROM t)),
c0 AS (
  SELECT id, post_id, user_id, parent_comment_id FROM forum_comments
  WHERE trim(text_content, ' ') <> '' AND post_id IN (SELECT id FROM p)),
lost AS (
  WITH RECURSIVE g(id, post_id) AS (
    SELECT c.id, c.post_id FROM c0 c LEFT JOIN c0 a ON a.id = c.parent_comment_id AND a.post_id = c.post_id
    WHERE c.parent_comment_id IS NOT NULL AND a.id IS NULL
    UNION
    SELECT c.id, c.post_id FROM c0 c JOIN g ON c.parent_comment_id = g.id AND c.post_id = g.post_id)
  SELECT id FROM g),
c AS (SELECT id, user_id FROM c0 WHERE id NOT IN (SELECT id FROM lost)),
v0 AS (
  SELECT id, post_id, user_id, CASE WHEN user_id IN (SELECT id FROM u) THEN user_id END AS voter
  FROM forum_votes WHERE vote IN (-1, 1) AND post_id IN (SELECT id FROM p)),
v AS (SELECT id, user_id FROM v0
      WHERE voter IS NULL OR id IN (SELECT min(id) FROM v0 WHERE voter IS NOT NULL GROUP BY post_id, voter)),
kept AS (
  SELECT 'topics' AS table_name, * FROM t UNION ALL SELECT 'posts', * FROM p
  UNION ALL SELECT 'comments', * FROM c UNION ALL SELECT 'votes', * FROM v)
SELECT DISTINCT 'users' AS table_name, id, 'removed' AS change FROM forum_users WHERE id NOT IN (SELECT id FROM u)
UNION ALL SELECT 'topics', id, 'removed' FROM forum_topics WHERE id NOT IN (SELECT id FROM t)
UNION ALL SELECT 'posts', id, 'removed' FROM forum_posts WHERE id NOT IN (SELECT id FROM p)
UNION ALL SELECT 'comments', id, 'removed' FROM forum_comments WHERE id NOT IN (SELECT id FROM c)
UNION ALL SELECT 'votes', id, 'removed' FROM forum_votes WHERE id NOT IN (SELECT id FROM v)
UNION ALL SELECT table_name, id, 'user_cleared' FROM kept WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM u)
