-- Posts with both or neither of url and text.
SELECT DISTINCT 'posts' AS table_name, 'exactly_one_content' AS rule, id AS row_id
FROM forum_posts WHERE (url IS NULL) = (text_content IS NULL)
