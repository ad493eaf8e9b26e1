"""Column names and fixed settings shared by every job."""

# The 11 lab measurements, in table order; this is also the default feature order.
FEATURES = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
]

LABEL = "quality"

# Training defaults: 70/30 split with seed 2019, depth 5, 32 bins.
SPLIT_SEED = 2019
TRAIN_FRACTION = 0.7
DEFAULT_MAX_DEPTH = 5
DEFAULT_MAX_BINS = 32
# Spark ML refuses trees deeper than 30.
MAX_SUPPORTED_DEPTH = 30

MEASUREMENT_COLUMNS = (
    ["sample_id", "estate_id", "lot_code", "wine_colour"]
    + FEATURES
    + [LABEL, "measured_at", "received_at", "source_file", "lab_note"]
)

RUN_STATUSES_OPEN = ("RUNNING", "SCHEDULED")
RUN_STATUSES_FAILED = ("FAILED", "KILLED")
