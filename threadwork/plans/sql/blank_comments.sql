-- Comments whose text is empty after stripping spaces.
SELECT * FROM forum_comments WHERE text_content IS NOT NULL AND trim(text_content, ' ') = ''
