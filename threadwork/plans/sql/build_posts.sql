-- build_posts over the legacy export.
WITH {legacy_ctes}
SELECT id, topic_id, user_id, title, url, text_content FROM posts
