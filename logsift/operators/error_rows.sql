-- Lines whose status is exactly 'error'.
SELECT * FROM auth_events WHERE status = 'error'
