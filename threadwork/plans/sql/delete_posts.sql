-- Rows removed by the post delete requests.
WITH gp AS (SELECT DISTINCT id FROM forum_posts
            WHERE id IN (SELECT entity_id FROM delete_requests WHERE entity = 'post'))
SELECT 'posts' AS table_name, id, 'removed' AS change FROM gp
UNION ALL SELECT 'comments', id, 'removed' FROM forum_comments WHERE post_id IN (SELECT id FROM gp)
UNION ALL SELECT 'votes', id, 'removed' FROM forum_votes WHERE post_id IN (SELECT id FROM gp)
