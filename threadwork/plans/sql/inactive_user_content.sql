-- Inactive users (as of 2027-01-01 UTC) with their numbers of posts, comments and votes.
WITH u AS (
  SELECT DISTINCT id, username, last_logged_in_at FROM forum_users
  WHERE last_logged_in_at IS NULL
     OR last_logged_in_at < TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 1 YEAR)
SELECT u.id AS user_id, u.username, u.last_logged_in_at,
  (SELECT count(*) FROM forum_posts p WHERE p.user_id = u.id) AS posts,
  (SELECT count(*) FROM forum_comments c WHERE c.user_id = u.id) AS comments,
  (SELECT count(*) FROM forum_votes v WHERE v.user_id = u.id) AS votes
FROM u
