"""Business rules shared by several jobs."""

# The transit network's time zone. Service dates are calendar dates in this zone.
SERVICE_ZONE = "America/New_York"

# A prediction is late when its delay is strictly above this threshold.
LATE_THRESHOLD_SEC = 300

# Live view settings: window duration, watermark delay for late data, and trigger interval.
WINDOW_SEC = 300
WATERMARK_SEC = 120
TRIGGER_SEC = 30

# Feed names, also used as landing file name prefixes.
TRIP_UPDATES_FEED = "trip_updates"
VEHICLE_POSITIONS_FEED = "vehicle_positions"
FEEDS = (TRIP_UPDATES_FEED, VEHICLE_POSITIONS_FEED)

# Status codes in the vehicle positions feed.
STOPPED_AT = 1
IN_TRANSIT_TO = 2
