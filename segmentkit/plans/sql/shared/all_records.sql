SELECT 'households' AS origin, * FROM households
UNION ALL BY NAME
SELECT 'updates' AS origin, * FROM household_updates
