SELECT DISTINCT dc_id_no,
       dc_id_no AS channel_id,
       if(ship_to = 1, 'D-' || dc_ship_addr1 || other_parts, 'DCW_M_') || dc_id_no AS warehouse_id,
       COLUMNS('dc_ship_addr(\d)') AS 'address_line_\1',
       dc_ship_city AS address_city,
       dc_ship_state AS address_state_province,
       dc_ship_zip AS address_postal_code,
       dc_ship_country AS address_country,
       ship_to,
       1 - ship_to AS mail_to,
       dc_active_flag
FROM (
    SELECT *,
           concat(*COLUMNS('dc_ship_(addr[23]|city|state|zip|country)')) AS other_parts,
           unnest([1, 0]) AS ship_to
    FROM channels
    WHERE dc_agent_type IN ('REP', 'DIS', 'PRT', 'SVC', 'OEM')
)
