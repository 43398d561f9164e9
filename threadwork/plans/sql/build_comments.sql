-- build_comments over the legacy export.
WITH {legacy_ctes}
SELECT id, post_id, user_id, parent_comment_id, text_content FROM comments
