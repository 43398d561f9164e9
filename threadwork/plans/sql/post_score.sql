-- Score of post 1.
SELECT p.id AS post_id, p.title,
       CAST(coalesce((SELECT sum(v.vote) FROM forum_votes v WHERE v.post_id = p.id), 0) AS BIGINT) AS score
FROM forum_posts p WHERE p.id = 1
