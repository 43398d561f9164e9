-- Legacy rows the migration leaves out.
SELECT 'bad_posts' AS table_name, id, 'no_topic' AS reason FROM bad_posts
WHERE topic IS NULL OR trim(topic, ' ') = ''
UNION ALL
SELECT 'bad_comments', id, 'no_post' FROM bad_comments
WHERE post_id IS NULL OR post_id NOT IN (SELECT id FROM bad_posts WHERE topic IS NOT NULL AND trim(topic, ' ') <> '')
