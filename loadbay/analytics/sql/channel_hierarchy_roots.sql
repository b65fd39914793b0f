-- uses: channel_parents, channel_ancestors
WITH RECURSIVE rooted(id, root_id, depth, id_path) AS (
    SELECT id, id, 0, id FROM channel_parents WHERE parent = id
    UNION ALL
    SELECT child.id, root_id, depth + 1, id_path || '/' || child.id
    FROM rooted
    JOIN channel_parents AS child ON child.parent = rooted.id AND child.id <> child.parent
)
SELECT id AS dc_id_no,
       parent AS parent_id,
       CASE WHEN root_id IS NOT NULL THEN 'rooted'
            WHEN id IN (
                SELECT member
                FROM channel_ancestors
                ANTI JOIN channel_parents AS known ON known.id = ancestor
            ) THEN 'orphan'
            ELSE 'cycle' END AS status,
       root_id, depth, id_path
FROM channel_parents
LEFT JOIN rooted USING (id)
