SELECT ViolationType,
  count(*) FILTER (WHERE Hour = 0) AS "0", count(*) FILTER (WHERE Hour = 1) AS "1",
  count(*) FILTER (WHERE Hour = 2) AS "2", count(*) FILTER (WHERE Hour = 3) AS "3",
  count(*) FILTER (WHERE Hour = 4) AS "4", count(*) FILTER (WHERE Hour = 5) AS "5",
  count(*) FILTER (WHERE Hour = 6) AS "6", count(*) FILTER (WHERE Hour = 7) AS "7",
  count(*) FILTER (WHERE Hour = 8) AS "8", count(*) FILTER (WHERE Hour = 9) AS "9",
  count(*) FILTER (WHERE Hour = 10) AS "10", count(*) FILTER (WHERE Hour = 11) AS "11",
  count(*) FILTER (WHERE Hour = 12) AS "12", count(*) FILTER (WHERE Hour = 13) AS "13",
  count(*) FILTER (WHERE Hour = 14) AS "14", count(*) FILTER (WHERE Hour = 15) AS "15",
  count(*) FILTER (WHERE Hour = 16) AS "16", count(*) FILTER (WHERE Hour = 17) AS "17",
  count(*) FILTER (WHERE Hour = 18) AS "18", count(*) FILTER (WHERE Hour = 19) AS "19",
  count(*) FILTER (WHERE Hour = 20) AS "20", count(*) FILTER (WHERE Hour = 21) AS "21",
  count(*) FILTER (WHERE Hour = 22) AS "22", count(*) FILTER (WHERE Hour = 23) AS "23"
FROM featured GROUP BY ViolationType
