-- Shared definitions: the migration's tables written over the legacy export.
lists AS (
  SELECT id AS post_id, 'upvotes' AS list, string_split(upvotes, ',') AS pieces FROM bad_posts WHERE upvotes IS NOT NULL
  UNION ALL
  SELECT id, 'downvotes', string_split(downvotes, ',') FROM bad_posts WHERE downvotes IS NOT NULL),
split_pieces AS (
  SELECT post_id, list, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS position FROM lists),
tokens AS (
  SELECT post_id, list, CAST(position AS INTEGER) AS position, trim(piece, ' ') AS token
  FROM split_pieces WHERE trim(piece, ' ') <> ''),
ballots AS (
  SELECT post_id, token AS username, CAST(CASE WHEN list = 'upvotes' THEN 1 ELSE -1 END AS SMALLINT) AS vote
  FROM tokens),
names AS (
  SELECT name FROM (
    SELECT trim(username, ' ') AS name FROM bad_posts
    UNION ALL SELECT trim(username, ' ') FROM bad_comments
    UNION ALL SELECT token FROM tokens) n
  WHERE name IS NOT NULL AND name <> ''),
users AS (
  SELECT CAST(row_number() OVER (ORDER BY username) AS BIGINT) AS id, username,
         CAST(NULL AS TIMESTAMPTZ) AS last_logged_in_at
  FROM (SELECT DISTINCT name AS username FROM names) d),
topics AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS id, name,
         CAST(NULL AS VARCHAR) AS description, CAST(NULL AS BIGINT) AS creator_user_id
  FROM (SELECT DISTINCT trim(topic, ' ') AS name FROM bad_posts
        WHERE topic IS NOT NULL AND trim(topic, ' ') <> '') d),
posts AS (
  SELECT b.id, t.id AS topic_id, u.id AS user_id, b.title, b.url, b.text_content
  FROM bad_posts b JOIN topics t ON t.name = trim(b.topic, ' ')
  LEFT JOIN users u ON u.username = trim(b.username, ' ')),
comments AS (
  SELECT c.id, c.post_id, u.id AS user_id, CAST(NULL AS BIGINT) AS parent_comment_id, c.text_content
  FROM bad_comments c LEFT JOIN users u ON u.username = trim(c.username, ' ')
  WHERE c.post_id IN (SELECT id FROM posts)),
votes AS (
  SELECT CAST(row_number() OVER (ORDER BY b.post_id, u.id, b.vote DESC) AS BIGINT) AS id,
         b.post_id, u.id AS user_id, b.vote
  FROM ballots b JOIN users u ON u.username = b.username)
