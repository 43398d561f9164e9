-- Row counts of the five migrated tables.
WITH {legacy_ctes}
SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'topics', count(*) FROM topics
UNION ALL SELECT 'posts', count(*) FROM posts
UNION ALL SELECT 'comments', count(*) FROM comments
UNION ALL SELECT 'votes', count(*) FROM votes
