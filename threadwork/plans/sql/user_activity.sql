-- Per user: posts, comments, votes cast, and karma (sum of votes on their posts).
WITH u AS (SELECT DISTINCT id, username FROM forum_users)
SELECT u.id AS user_id, u.username,
  (SELECT count(*) FROM forum_posts p WHERE p.user_id = u.id) AS posts,
  (SELECT count(*) FROM forum_comments c WHERE c.user_id = u.id) AS comments,
  (SELECT count(*) FROM forum_votes v WHERE v.user_id = u.id) AS votes_cast,
  CAST(coalesce((SELECT sum(v.vote) FROM forum_votes v JOIN forum_posts p ON p.id = v.post_id
                 WHERE p.user_id = u.id), 0) AS BIGINT) AS karma
FROM u
