-- build_votes over the legacy export.
WITH {legacy_ctes}
SELECT id, post_id, user_id, vote FROM votes
