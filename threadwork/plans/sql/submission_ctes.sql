-- Shared definitions: submissions resolved and validated.
s AS (SELECT DISTINCT ON (submission_id) * FROM post_submissions),
tk AS (SELECT name, min(id) AS topic_id FROM forum_topics WHERE name IS NOT NULL GROUP BY name),
uk AS (SELECT username, CASE WHEN count(*) = 1 THEN min(id) END AS user_id
       FROM (SELECT DISTINCT id, username FROM forum_users WHERE username IS NOT NULL) d GROUP BY username),
r AS (
  SELECT s.submission_id, s.submitted_at, s.received_at, tk.topic_id, uk.user_id,
         tk.topic_id IS NOT NULL
         AND coalesce(trim(s.title, ' ') <> '' AND length(rtrim(s.title, ' ')) <= 150, false)
         AND ((s.url IS NULL) <> (s.text_content IS NULL))
         AND coalesce(trim(s.url, ' ') <> '', true)
         AND coalesce(trim(s.text_content, ' ') <> '', true) AS accepted
  FROM s LEFT JOIN tk ON tk.name = trim(s.topic, ' ') LEFT JOIN uk ON uk.username = trim(s.username, ' '))
