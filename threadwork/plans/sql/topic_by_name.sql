-- Exact topic name match for the default name.
SELECT id, name, description, creator_user_id FROM forum_topics WHERE name = 'Daily Talk'
