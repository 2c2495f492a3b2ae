"""Standard parameters of the packaged jobs.

They describe one realistic request mix over the metro-area data: the
largest dataset, a downtown box, one week of samples and five neighbours.
"""

from wayfold.geometry import Box

# The dataset the single-dataset jobs read.
DATASET = "metro_all"
# A downtown box, latitude and longitude in degrees.
BOX = Box(lat_min=47.36, lon_min=8.52, lat_max=47.39, lon_max=8.56)
# The downtown box that is asked of uploaded datasets.
UPLOAD_BOX = Box(lat_min=47.36, lon_min=8.53, lat_max=47.38, lon_max=8.56)
# One week, 2026-03-09 to 2026-03-16 00:00 UTC, epoch seconds.
TIME_MIN = 1773014400
TIME_MAX = 1773619200
# Neighbour count of the nearest-trajectory jobs.
K = 5
# A downtown location for the nearest-to-point job.
POINT_LAT = 47.3769
POINT_LON = 8.5417
# Grid cell size in degrees for density grids.
CELL = 0.01
# Distance threshold in degrees for proximity joins (about 20 m).
EPS = 0.0002
# Distance in degrees (about 300 m) and time window in seconds of a meeting.
MEET_EPS = 0.003
MEET_WINDOW = 900
# Gap in seconds that counts as lost signal.
GAP_SECONDS = 300
# Speed above which a jump is impossible, degrees per second (about 1 km/s).
MAX_RATE = 0.01
# Silence in seconds that ends a trip in the live feed.
SESSION_GAP = 600
# Greatest distance in degrees (about 500 m) between trajectories on the same route.
ROUTE_EPS = 0.005
# Trips before this time, 2026-03-23 00:00 UTC, teach the travel time model; later ones are predicted.
LEARN_BEFORE = 1774224000
