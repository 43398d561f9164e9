-- Replies from each known author to each known parent author.
SELECT r.user_id AS from_user_id, p.user_id AS to_user_id, count(*) AS replies
FROM forum_comments r JOIN forum_comments p ON p.id = r.parent_comment_id
WHERE r.user_id IS NOT NULL AND p.user_id IS NOT NULL
GROUP BY 1, 2
