-- Depth and root of every comment.
WITH {thread_ctes}
SELECT id, post_id, root_id, depth FROM depths
