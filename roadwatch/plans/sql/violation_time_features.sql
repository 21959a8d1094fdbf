SELECT ViolationID, Timestamp_clean, Hour, DayOfWeek, Month, Year, ThreeHourWindow, Weekend
FROM featured
