-- Shared definitions: rows removed or cleared by the delete requests.
req AS (SELECT DISTINCT entity, entity_id FROM delete_requests),
gone_users AS (SELECT DISTINCT id FROM forum_users WHERE id IN (SELECT entity_id FROM req WHERE entity = 'user')),
gone_topics AS (SELECT DISTINCT id FROM forum_topics WHERE id IN (SELECT entity_id FROM req WHERE entity = 'topic')),
gone_posts AS (SELECT DISTINCT id FROM forum_posts
               WHERE id IN (SELECT entity_id FROM req WHERE entity = 'post')
                  OR topic_id IN (SELECT id FROM gone_topics)),
closure AS (
  WITH RECURSIVE g(id, post_id) AS (
    SELECT id, post_id FROM forum_comments WHERE id IN (SELECT entity_id FROM req WHERE entity = 'comment')
    UNION
    SELECT c.id, c.post_id FROM forum_comments c JOIN g ON c.parent_comment_id = g.id AND c.post_id = g.post_id)
  SELECT id FROM g),
gone_comments AS (SELECT id FROM forum_comments WHERE post_id IN (SELECT id FROM gone_posts)
                  UNION SELECT id FROM closure),
gone_votes AS (SELECT id FROM forum_votes WHERE post_id IN (SELECT id FROM gone_posts))
