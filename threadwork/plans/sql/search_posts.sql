-- The 20 posts that fit the words of each topic's name best.
WITH words AS (
  SELECT id AS post_id, unnest(regexp_extract_all(lower(concat_ws(chr(10), title, text_content)),
                                                  '[\p{L}\p{M}\p{N}]+')) AS word FROM forum_posts),
postings AS (SELECT post_id, word, count(*) AS f FROM words GROUP BY ALL),
lengths AS (SELECT post_id, count(*) AS l FROM words GROUP BY ALL),
posts_with AS (SELECT word, count(*) AS n FROM postings GROUP BY ALL),
totals AS (SELECT count(*) AS n, (SELECT count(*) FROM words) / count(*) AS a FROM forum_posts),
asked AS (SELECT DISTINCT id AS topic_id, unnest(regexp_extract_all(lower(name), '[\p{L}\p{M}\p{N}]+')) AS word
          FROM forum_topics),
scored AS (
  SELECT q.topic_id, p.post_id,
         round(sum(ln(1 + (t.n - w.n + 0.5) / (w.n + 0.5)) * 2.2 * p.f
                   / (p.f + 1.2 * (0.25 + 0.75 * s.l / t.a))), 6) AS score
  FROM asked q JOIN postings p USING (word) JOIN posts_with w USING (word) JOIN lengths s USING (post_id), totals t
  GROUP BY ALL)
SELECT topic_id, post_id, score, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY topic_id ORDER BY score DESC, post_id) AS rank FROM scored)
WHERE rank <= 20
