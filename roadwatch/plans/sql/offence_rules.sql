-- Sets of offences shared by at least 1% of the vehicles, each split into one
-- offence and the others.
WITH offenders AS (
    SELECT VehicleID, list(DISTINCT ViolationType) AS types
    FROM current_versions WHERE VehicleID IS NOT NULL GROUP BY VehicleID),
names AS (
    SELECT name, row_number() OVER (ORDER BY name) - 1 AS place
    FROM (SELECT DISTINCT unnest(types) AS name FROM offenders)),
sets AS (  -- one for each number whose bits choose among the nine names
    SELECT DISTINCT types FROM (
        SELECT list(name ORDER BY name) AS types
        FROM names JOIN generate_series(1, 511) AS numbers(choice) ON (choice >> place) & 1 = 1
        GROUP BY choice)),
shared AS (
    SELECT s.types, count(*) AS vehicles
    FROM sets s JOIN offenders o ON list_has_all(o.types, s.types) GROUP BY s.types),
total AS (SELECT count(*) AS n FROM offenders)
SELECT array_to_string(others.types, ', ') AS offences, one.types[1] AS also_commits, both_.vehicles,
       both_.vehicles / others.vehicles AS confidence,
       both_.vehicles / others.vehicles / (one.vehicles / total.n) AS lift
FROM shared both_
JOIN shared others ON len(others.types) = len(both_.types) - 1 AND list_has_all(both_.types, others.types)
JOIN shared one ON len(one.types) = 1 AND list_has_all(both_.types, one.types) AND NOT list_has_all(others.types, one.types)
CROSS JOIN total
WHERE 100 * both_.vehicles >= total.n
