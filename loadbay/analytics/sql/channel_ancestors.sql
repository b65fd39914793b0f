-- Each channel id with itself and with every id that it reaches by following parents.
-- uses: channel_parents
WITH RECURSIVE reached(member, ancestor) AS (
    SELECT id, id FROM channel_parents
    UNION
    SELECT member, parent FROM reached JOIN channel_parents ON id = ancestor
)
SELECT * FROM reached
