-- Shared definitions: three-level comment objects.
u AS (SELECT DISTINCT id, username FROM forum_users),
c AS (SELECT c.id, c.post_id, c.parent_comment_id, c.text_content, u.username
      FROM forum_comments c LEFT JOIN u ON u.id = c.user_id),
l3 AS (SELECT parent_comment_id AS pid,
              list({'comment_id': id, 'username': username, 'text_content': text_content} ORDER BY id) AS ch
       FROM c WHERE parent_comment_id IS NOT NULL GROUP BY parent_comment_id),
l2 AS (SELECT c.parent_comment_id AS pid,
              list({'comment_id': c.id, 'username': c.username, 'text_content': c.text_content,
                    'children': coalesce(l3.ch, [])} ORDER BY c.id) AS ch
       FROM c LEFT JOIN l3 ON l3.pid = c.id WHERE c.parent_comment_id IS NOT NULL
       GROUP BY c.parent_comment_id),
l1 AS (SELECT c.post_id,
              to_json(list({'comment_id': c.id, 'username': c.username, 'text_content': c.text_content,
                            'children': coalesce(l2.ch, [])} ORDER BY c.id)) AS tree
       FROM c LEFT JOIN l2 ON l2.pid = c.id WHERE c.parent_comment_id IS NULL
       GROUP BY c.post_id)
