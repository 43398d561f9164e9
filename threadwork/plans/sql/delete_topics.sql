-- Rows removed by the topic delete requests.
WITH gt AS (SELECT DISTINCT id FROM forum_topics
            WHERE id IN (SELECT entity_id FROM delete_requests WHERE entity = 'topic')),
gp AS (SELECT id FROM forum_posts WHERE topic_id IN (SELECT id FROM gt))
SELECT 'topics' AS table_name, id, 'removed' AS change FROM gt
UNION ALL SELECT 'posts', id, 'removed' FROM gp
UNION ALL SELECT 'comments', id, 'removed' FROM forum_comments WHERE post_id IN (SELECT id FROM gp)
UNION ALL SELECT 'votes', id, 'removed' FROM forum_votes WHERE post_id IN (SELECT id FROM gp)
