-- uses: channel_parents, channel_ancestors, decoded_shipments
SELECT ancestor AS dc_id_no,
       count(*) AS channel_count,
       coalesce(sum(people), 0)::BIGINT AS contact_count,
       coalesce(sum(shipped) FILTER (member = ancestor), 0)::BIGINT AS own_shipments,
       coalesce(sum(shipped), 0)::BIGINT AS total_shipments
FROM channel_ancestors
SEMI JOIN channel_parents ON id = ancestor
LEFT JOIN (
    SELECT dc_id_no AS member, count(DISTINCT per_id_no) AS people
    FROM channels
    JOIN channel_people ON per_dc_key = dc_key
    GROUP BY ALL
) USING (member)
LEFT JOIN (
    SELECT sales_office_number AS member, count(*) AS shipped
    FROM decoded_shipments
    WHERE fs_equipment = 1 AND fs_returned = 0
    GROUP BY ALL
) USING (member)
GROUP BY ancestor
