SELECT o.outcome, count(r.outcome) AS rows
FROM (VALUES ('kept'), ('bad_time'), ('bad_type'), ('bad_coordinates')) o(outcome)
LEFT JOIN (SELECT coalesce(reject_reason, 'kept') AS outcome FROM reasons) r USING (outcome)
GROUP BY o.outcome
