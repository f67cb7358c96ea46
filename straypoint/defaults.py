"""Detection settings used when a dataset's registry row leaves them null."""

# Number of k-means clusters, threshold multiplier a, and clustering seed.
DEFAULT_K = 200
DEFAULT_A = 3.5
DEFAULT_SEED = 22

# A cluster whose sigma is not above this share of its mu is treated as having
# no spread, so rounding noise on equal distances never flags a point.
SIGMA_FLOOR = 1e-9

# Lateness limit used by the monitoring jobs, in seconds (one day).
LATE_SECONDS = 86400

# Observations stamped before this instant come from a reset device clock.
CLOCK_RESET_BEFORE = "2000-01-01 00:00:00"

# k-means iteration limits: at most this many center updates, stopping early
# once no center moves more than the tolerance (in scaled units).
MAX_ITERATIONS = 20
TOLERANCE = 1e-4

# Largest number of rows a side table may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000
