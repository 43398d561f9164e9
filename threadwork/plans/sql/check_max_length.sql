-- Values longer than their limit once trailing spaces are cut.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'username_too_long' AS rule, id AS row_id FROM forum_users WHERE length(rtrim(username, ' ')) > 25
  UNION ALL SELECT 'topics', 'name_too_long', id FROM forum_topics WHERE length(rtrim(name, ' ')) > 30
  UNION ALL SELECT 'topics', 'description_too_long', id FROM forum_topics WHERE length(rtrim(description, ' ')) > 500
  UNION ALL SELECT 'posts', 'title_too_long', id FROM forum_posts WHERE length(rtrim(title, ' ')) > 150
  UNION ALL SELECT 'posts', 'url_too_long', id FROM forum_posts WHERE length(rtrim(url, ' ')) > 4000)
