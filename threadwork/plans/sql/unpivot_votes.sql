-- unpivot_votes over the legacy export.
WITH {legacy_ctes}
SELECT post_id, username, vote FROM ballots
