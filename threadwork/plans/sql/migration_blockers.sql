-- Legacy rows that would make the migration reject the load, with the rule each breaks.
WITH {legacy_ctes},
kept AS (SELECT id FROM bad_posts WHERE topic IS NOT NULL AND trim(topic, ' ') <> ''),
voter_stats AS (
  SELECT post_id, max(length(token)) AS longest, count(*) AS pieces, count(DISTINCT token) AS names
  FROM tokens GROUP BY post_id),
p AS (SELECT b.*, b.id IN (SELECT id FROM kept) AS is_kept, s.longest, s.pieces, s.names
      FROM bad_posts b LEFT JOIN voter_stats s ON s.post_id = b.id)
SELECT 'bad_posts' AS table_name, id, 'author_too_long' AS reason FROM p WHERE length(trim(username, ' ')) > 25
UNION ALL SELECT 'bad_posts', id, 'voter_too_long' FROM p WHERE longest > 25
UNION ALL SELECT 'bad_posts', id, 'topic_too_long' FROM p WHERE length(trim(topic, ' ')) > 30
UNION ALL SELECT 'bad_posts', id, 'title_missing' FROM p WHERE is_kept AND title IS NULL
UNION ALL SELECT 'bad_posts', id, 'title_too_long' FROM p WHERE is_kept AND length(rtrim(title, ' ')) > 150
UNION ALL SELECT 'bad_posts', id, 'url_too_long' FROM p WHERE is_kept AND length(rtrim(url, ' ')) > 4000
UNION ALL SELECT 'bad_posts', id, 'title_blank' FROM p WHERE is_kept AND trim(title, ' ') = ''
UNION ALL SELECT 'bad_posts', id, 'url_blank' FROM p WHERE is_kept AND trim(url, ' ') = ''
UNION ALL SELECT 'bad_posts', id, 'text_blank' FROM p WHERE is_kept AND trim(text_content, ' ') = ''
UNION ALL SELECT 'bad_posts', id, 'content_not_exactly_one' FROM p WHERE is_kept AND (url IS NULL) = (text_content IS NULL)
UNION ALL SELECT 'bad_posts', id, 'repeated_voter' FROM p WHERE pieces > names
UNION ALL SELECT 'bad_posts', id, 'votes_on_dropped_post' FROM p WHERE NOT is_kept AND coalesce(pieces, 0) > 0
UNION ALL SELECT 'bad_comments', id, 'author_too_long' FROM bad_comments WHERE length(trim(username, ' ')) > 25
UNION ALL SELECT 'bad_comments', id, 'text_missing' FROM bad_comments
  WHERE post_id IN (SELECT id FROM kept) AND text_content IS NULL
UNION ALL SELECT 'bad_comments', id, 'text_blank' FROM bad_comments
  WHERE post_id IN (SELECT id FROM kept) AND trim(text_content, ' ') = ''
