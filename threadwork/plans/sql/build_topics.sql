-- build_topics over the legacy export.
WITH {legacy_ctes}
SELECT id, name, description, creator_user_id FROM topics
