-- The 100 IT agents with the highest sales amount, activity and profile side by side.
SELECT a.id, a.area, a.calls_made, a.calls_successful, p.name, p.address, p.sales_amount
FROM agent_activity a JOIN agent_profiles p ON a.id = p.id
WHERE a.area = 'IT'
ORDER BY p.sales_amount DESC NULLS LAST, a.id ASC NULLS LAST, a.calls_made ASC NULLS LAST,
         a.calls_successful ASC NULLS LAST, p.name ASC NULLS LAST, p.address ASC NULLS LAST
LIMIT 100
