"""Names and constants shared by every job.

Column names follow the source system in lower case (``refferal_indicator`` is spelled so).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Lines of business served by the models; feed rows must name one of these exactly.
LOBS: tuple[str, ...] = ("Commercial", "Medicare", "MediAid")

# Unique key of a claim line within the history.
LINE_KEY: tuple[str, ...] = ("hc_claim_id", "seq", "lob")
# Key of a feed row; rows equal on it are identical copies.
FEED_ROW_KEY: tuple[str, ...] = ("hc_claim_id", "seq", "received_at")

# Raw claim columns used as categorical features, plus the derived age band.
RAW_FEATURES: tuple[str, ...] = (
    "placeofservice",
    "age_group",
    "userid",
    "meme_sex",
    "meme_marital_status",
    "auth_indicator",
    "refferal_indicator",
    "cob_ind",
    "cap_ind",
    "servicing_provider_id",
)
# Descriptions attached from the five code maps.
MAP_FEATURES: tuple[str, ...] = ("cpt_map", "icd_map", "drg_map", "pos_map", "tos_map")
# The fifteen categorical features, in the order the model sees them.
FEATURES: tuple[str, ...] = RAW_FEATURES + MAP_FEATURES

# The nine weight-of-evidence statistics attached to each category, in storage order.
STAT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("count", T.LongType()),
    ("event", T.LongType()),
    ("non_event", T.LongType()),
    ("event_rate", T.DoubleType()),
    ("non_event_rate", T.DoubleType()),
    ("event_distribution", T.DoubleType()),
    ("non_event_distribution", T.DoubleType()),
    ("woe", T.DoubleType()),
    ("information_value", T.DoubleType()),
)
STAT_NAMES: tuple[str, ...] = tuple(name for name, _ in STAT_FIELDS)
STATS_TYPE = T.StructType([T.StructField(n, t, True) for n, t in STAT_FIELDS])

# Stages of one preparation run, in the order they run.
STAGES: tuple[str, ...] = ("Load", "Cleanse", "Transform", "Intake")
STATUS_PASSED = 1
STATUS_FAILED = 3
# A stage passes its data check with more than this many rows.
MIN_ROWS = 10

# Tile counts: nine tiles when evaluating a model, ten when scoring the feed.
EVAL_TILES = 9
SCORE_TILES = 10
HIGH_RISK_TILES = 3
HIGH_RISK = "High Risk"
LOW_RISK = "Low Risk"

# Category used for a missing value when fitting statistics.
MISSING_CATEGORY = "NA"
# Description given to a diagnosis group that no map row describes.
DRG_DEFAULT = "Others"
