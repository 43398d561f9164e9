-- The comments reconciliation check.
SELECT * FROM (
WITH {legacy_ctes},
checks AS (
  SELECT 1 AS k, 'users' AS check_name, (SELECT count(DISTINCT name) FROM names) AS expected, (SELECT count(*) FROM users) AS actual
  UNION ALL SELECT 2, 'topics', (SELECT count(DISTINCT trim(topic, ' ')) FROM bad_posts WHERE trim(topic, ' ') <> ''), (SELECT count(*) FROM topics)
  UNION ALL SELECT 3, 'posts', (SELECT count(*) FROM bad_posts), (SELECT count(*) FROM posts)
  UNION ALL SELECT 4, 'comments', (SELECT count(*) FROM bad_comments), (SELECT count(*) FROM comments)
  UNION ALL SELECT 5, 'votes', (SELECT count(*) FROM tokens), (SELECT count(*) FROM votes)
  UNION ALL SELECT 6, 'content_source', 0, (SELECT count(*) FROM posts WHERE (url IS NULL) = (text_content IS NULL))
  UNION ALL SELECT 7, 'blank_comments', 0, (SELECT count(*) FROM comments WHERE trim(text_content, ' ') = '')
  UNION ALL SELECT 8, 'vote_values', 0, (SELECT count(*) FROM votes WHERE vote NOT IN (-1, 1))
  UNION ALL SELECT 9, 'duplicate_votes', 0, (SELECT count(*) FROM (SELECT post_id, user_id FROM votes
      WHERE user_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) d))
SELECT check_name, CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual,
       expected = actual AS ok FROM checks
) v WHERE check_name = 'comments'
