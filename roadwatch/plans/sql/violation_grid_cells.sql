SELECT ViolationID, Latitude, Longitude, LatGrid, LonGrid FROM featured
