"""Default settings shared by all jobs."""

NON_FIGHT = "NonFight"
FIGHT = "Fight"
CLASSES = (NON_FIGHT, FIGHT)

# Detection: frames per window, minimum alert confidence, allowed lateness of out-of-order frames, trigger interval.
WINDOW_FRAMES = 16
ALERT_THRESHOLD = 0.6
ALLOWED_LATENESS_MS = 5_000
TRIGGER_INTERVAL = "2 seconds"

# Fallback frames per second for recordings with a missing or invalid frame rate.
FRAME_RATE = 10.0

# Dimension of the per-frame feature vectors extracted by edge cameras.
EDGE_WIDTH = 16

# Dashboard: rows in the alert log, and how long a camera's status stays FIGHT after an alert.
RECENT_ALERTS = 50
STATUS_HOLD_MS = 5_000

# Training: frames per colour clip, holdout percentage for test and for validation, clips per batch, random seed.
COLOUR_CLIP_FRAMES = 10
HOLD_OUT_PERCENT = 20
BATCH_SIZE = 8
SEED = 42

# Number of consecutive epochs without improvement before training stops.
EARLY_STOPPING_PATIENCE = 10
