"""roadwatch: traffic-violation analytics as composable Spark DataFrame jobs.

The package cleans a raw violation feed, counts violations by time, type and
place, finds grid hotspots by z-score and k-means, filters and exports rows for
exploration, and turns object-detector output from camera frames into
violation rows.  Every operator takes and returns a lazy DataFrame so that
Catalyst sees the whole plan; the jobs in :mod:`roadwatch.plans` read tables
from a folder, run the operators and write their results.
"""

__version__ = "0.1.0"
