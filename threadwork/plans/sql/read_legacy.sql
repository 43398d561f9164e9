-- Both legacy tables as one tagged table.
SELECT 'bad_posts' AS table_name, id, topic, username, title, url, text_content, upvotes, downvotes,
       CAST(NULL AS BIGINT) AS post_id FROM bad_posts
UNION ALL
SELECT 'bad_comments', id, NULL, username, NULL, NULL, text_content, NULL, NULL, post_id FROM bad_comments
