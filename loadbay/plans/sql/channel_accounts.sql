-- uses: labelled_channels, channel_root_accounts
SELECT * FROM channel_root_accounts
UNION
SELECT * FROM labelled_channels WHERE dc_parent_id_no <> dc_id_no
