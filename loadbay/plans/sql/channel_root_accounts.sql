-- uses: labelled_channels
SELECT DISTINCT * REPLACE ('' AS dc_parent_id_no)
FROM labelled_channels
WHERE labelled_channels.dc_parent_id_no = dc_id_no
