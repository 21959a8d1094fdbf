-- Periods in which nothing about a violation changed; of versions that arrive
-- together the one that becomes current counts.
WITH arrivals AS (
    SELECT ViolationID, received_at, row_number() OVER (
               PARTITION BY ViolationID, received_at
               ORDER BY source_file COLLATE "C" DESC, Timestamp_clean DESC,
                        ViolationType COLLATE "C", Severity COLLATE "C",
                        LocationID COLLATE "C" NULLS LAST, VehicleID COLLATE "C" NULLS LAST,
                        Latitude, Longitude) AS place,
           {'VehicleID': VehicleID, 'ViolationType': ViolationType, 'Severity': Severity,
            'Timestamp_clean': Timestamp_clean, 'LocationID': LocationID,
            'Latitude': Latitude, 'Longitude': Longitude} AS state
    FROM cleaned),
begun AS (
    SELECT *, lag(state) OVER (PARTITION BY ViolationID ORDER BY received_at) AS before
    FROM arrivals WHERE place = 1)
SELECT ViolationID, unnest(state), received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY ViolationID ORDER BY received_at) AS valid_to
FROM begun WHERE before IS DISTINCT FROM state
