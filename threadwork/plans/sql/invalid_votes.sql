-- Votes whose non-NULL value is neither -1 nor 1.
SELECT * FROM forum_votes WHERE vote IS NOT NULL AND vote NOT IN (-1, 1)
