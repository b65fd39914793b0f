SELECT DISTINCT per_id_no || '-' || left(dc_id_no, 30) AS warehouse_id,
       COLUMNS('per_(.*_name|mi|email|emp_title|roletype|phone|principal|lit_contact)'),
       if(person.per_active = 0, 'No', 'Yes') AS per_active,
       if(person.per_active = 0, 'Inactive', 'Active') AS status,
       per_biz_record,
       per_inactive_date,
       per_id_no,
       dc_id_no,
       'RT_CONTACT' AS record_type_id
FROM channel_people AS person
JOIN channels ON dc_key = per_dc_key
WHERE dc_agent_type IN ('REP', 'PRT', 'SVC', 'UPL')
