-- Row counts of the stored lookup layouts.
SELECT 'posts_by_topic' AS layout, count(*) AS row_count FROM forum_posts
UNION ALL SELECT 'posts_by_user', count(*) FROM forum_posts
UNION ALL SELECT 'link_posts', count(*) FROM forum_posts WHERE url IS NOT NULL
UNION ALL SELECT 'comments_by_post', count(*) FROM forum_comments
UNION ALL SELECT 'top_level_comments', count(*) FROM forum_comments WHERE parent_comment_id IS NULL
UNION ALL SELECT 'comments_by_parent', count(*) FROM forum_comments
UNION ALL SELECT 'comments_by_user', count(*) FROM forum_comments
UNION ALL SELECT 'votes_by_post', count(*) FROM forum_votes
UNION ALL SELECT 'users_by_login', count(*) FROM forum_users
