-- Comments per depth per post, for comments that reach a top-level comment.
WITH {thread_ctes}
SELECT post_id, depth, count(*) AS comments FROM depths WHERE depth IS NOT NULL GROUP BY post_id, depth
