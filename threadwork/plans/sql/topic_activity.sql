-- Per topic: posts, comments and votes on its posts, and their total score.
SELECT t.id AS topic_id, t.name,
  (SELECT count(*) FROM forum_posts p WHERE p.topic_id = t.id) AS posts,
  (SELECT count(*) FROM forum_comments c JOIN forum_posts p ON p.id = c.post_id
    WHERE p.topic_id = t.id) AS comments,
  (SELECT count(*) FROM forum_votes v JOIN forum_posts p ON p.id = v.post_id
    WHERE p.topic_id = t.id) AS votes,
  CAST(coalesce((SELECT sum(v.vote) FROM forum_votes v JOIN forum_posts p ON p.id = v.post_id
    WHERE p.topic_id = t.id), 0) AS BIGINT) AS score
FROM forum_topics t
