-- Lines with status 'warning' raised by the account 'root', compared exactly.
SELECT * FROM auth_events WHERE status = 'warning' AND "user" = 'root'
