-- The distributors that become accounts, still with the parent id that the source gives them.
-- uses: channel_products
SELECT dc_co_name, label AS dc_agent_type, dc_id_no, dc_parent_id_no,
       COLUMNS('^dc_(location|phone|co_email|co_website|co_fax|speed_no|mail_qty)$'),
       lk_value AS con_name,
       COLUMNS('^dc_(dist_notes|active_flag|reg_office)$'),
       'RT_ACCOUNT' AS record_type_id,
       (
           SELECT string_agg(DISTINCT pro_desc, ';' ORDER BY pro_desc)
           FROM channel_products
           WHERE dr_dc_key = dc_key
       ) AS products
FROM channels
JOIN (
    VALUES ('REP', 'Independent Rep'), ('DIS', 'Independent Rep'), ('PRT', 'Parts Distributor'),
           ('SVC', 'Factory Service'), ('OEM', 'OEM')
) AS labels(agent_type, label) ON agent_type = channels.dc_agent_type
LEFT JOIN lookups ON lk_kind = 'continent' AND lk_key = dc_con_key
