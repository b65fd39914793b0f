-- The CRM's codes for the warehouse's names of the two order systems.
SELECT * FROM (VALUES ('Oracle107', '1'), ('OracleR12', '2')) AS codes(system_name, code)
