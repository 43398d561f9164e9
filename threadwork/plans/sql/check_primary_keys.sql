-- Ids that are NULL or held by two or more rows.
SELECT 'users' AS table_name, 'primary_key' AS rule, id AS row_id FROM forum_users GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'topics', 'primary_key', id FROM forum_topics GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'posts', 'primary_key', id FROM forum_posts GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'comments', 'primary_key', id FROM forum_comments GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'votes', 'primary_key', id FROM forum_votes GROUP BY id HAVING id IS NULL OR count(*) > 1
