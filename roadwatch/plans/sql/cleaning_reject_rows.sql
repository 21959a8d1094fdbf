SELECT * FROM reasons WHERE reject_reason IS NOT NULL
