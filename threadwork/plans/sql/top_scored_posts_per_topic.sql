-- Per topic, its 10 best-scored posts (ties: higher id first).
WITH s AS (
  SELECT p.id, p.topic_id, p.title,
         CAST(coalesce((SELECT sum(v.vote) FROM forum_votes v WHERE v.post_id = p.id), 0) AS BIGINT) AS score
  FROM forum_posts p WHERE p.topic_id IN (SELECT id FROM forum_topics)),
r AS (SELECT *, row_number() OVER (PARTITION BY topic_id ORDER BY score DESC, id DESC) AS rank FROM s)
SELECT topic_id, id AS post_id, title, score, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
