-- Per post: upvotes, downvotes, other non-NULL values, and score.
SELECT p.id AS post_id,
  count(v.id) FILTER (WHERE v.vote = 1) AS upvotes,
  count(v.id) FILTER (WHERE v.vote = -1) AS downvotes,
  count(v.id) FILTER (WHERE v.vote NOT IN (1, -1)) AS invalid,
  CAST(coalesce(sum(v.vote), 0) AS BIGINT) AS score
FROM forum_posts p LEFT JOIN forum_votes v ON v.post_id = p.id
GROUP BY p.id
