-- Score of every post.
SELECT p.id AS post_id, p.title, CAST(coalesce(s.score, 0) AS BIGINT) AS score
FROM forum_posts p
LEFT JOIN (SELECT post_id, sum(vote) AS score FROM forum_votes GROUP BY post_id) s ON s.post_id = p.id
