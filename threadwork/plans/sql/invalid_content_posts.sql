-- Posts with both or neither of url and text.
SELECT * FROM forum_posts WHERE (url IS NULL) = (text_content IS NULL)
