-- What each named row's removal would take with it, if it were the only one.
WITH req AS (SELECT entity, entity_id, count(DISTINCT request_id) AS requests FROM delete_requests GROUP BY ALL),
gone_users AS (SELECT DISTINCT u.id FROM forum_users u JOIN req r ON r.entity = 'user' AND r.entity_id = u.id),
gone_topics AS (SELECT t.id FROM forum_topics t JOIN req r ON r.entity = 'topic' AND r.entity_id = t.id),
gone_posts AS (
  SELECT r.entity, r.entity_id, p.id FROM forum_posts p JOIN req r ON r.entity = 'post' AND r.entity_id = p.id
  UNION ALL SELECT 'topic', t.id, p.id FROM forum_posts p JOIN gone_topics t ON t.id = p.topic_id),
closure AS (
  WITH RECURSIVE g(seed, id, post_id) AS (
    SELECT c.id, c.id, c.post_id FROM forum_comments c JOIN req r ON r.entity = 'comment' AND r.entity_id = c.id
    UNION
    SELECT g.seed, c.id, c.post_id FROM forum_comments c JOIN g ON c.parent_comment_id = g.id AND c.post_id = g.post_id)
  SELECT seed, id FROM g),
effects AS (
  SELECT 'user' AS entity, id AS entity_id, 'users' AS what FROM gone_users
  UNION ALL SELECT 'topic', id, 'topics' FROM gone_topics
  UNION ALL SELECT entity, entity_id, 'posts' FROM gone_posts
  UNION ALL SELECT g.entity, g.entity_id, 'comments' FROM gone_posts g JOIN forum_comments c ON c.post_id = g.id
  UNION ALL SELECT g.entity, g.entity_id, 'votes' FROM gone_posts g JOIN forum_votes v ON v.post_id = g.id
  UNION ALL SELECT 'comment', seed, 'comments' FROM closure
  UNION ALL SELECT 'user', u.id, 'cleared' FROM gone_users u JOIN (
    SELECT creator_user_id AS user_id FROM forum_topics UNION ALL SELECT user_id FROM forum_posts
    UNION ALL SELECT user_id FROM forum_comments UNION ALL SELECT user_id FROM forum_votes) x ON x.user_id = u.id)
SELECT r.entity, r.entity_id, r.requests,
       count(*) FILTER (WHERE what = 'users') AS users, count(*) FILTER (WHERE what = 'topics') AS topics,
       count(*) FILTER (WHERE what = 'posts') AS posts, count(*) FILTER (WHERE what = 'comments') AS comments,
       count(*) FILTER (WHERE what = 'votes') AS votes, count(*) FILTER (WHERE what = 'cleared') AS user_cleared
FROM req r LEFT JOIN effects e ON e.entity = r.entity AND e.entity_id = r.entity_id
GROUP BY ALL
