-- Text values that are empty or only spaces.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'username_blank' AS rule, id AS row_id FROM forum_users WHERE trim(username, ' ') = ''
  UNION ALL SELECT 'topics', 'name_blank', id FROM forum_topics WHERE trim(name, ' ') = ''
  UNION ALL SELECT 'posts', 'title_blank', id FROM forum_posts WHERE trim(title, ' ') = ''
  UNION ALL SELECT 'posts', 'url_blank', id FROM forum_posts WHERE trim(url, ' ') = ''
  UNION ALL SELECT 'posts', 'text_content_blank', id FROM forum_posts WHERE trim(text_content, ' ') = ''
  UNION ALL SELECT 'comments', 'text_content_blank', id FROM forum_comments WHERE trim(text_content, ' ') = '')
