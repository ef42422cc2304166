"""Analytical defaults of the sentiment job.

Every value here is a parameter of some function; these are the defaults a
caller gets when it passes nothing.
"""

from __future__ import annotations

# Clause marks: the only one-character symbols kept as tokens; n-grams never
# span one of them.
CLAUSE_MARKS = (".", ",", "!", "?", ";", ":")

# Decision thresholds on each head's class-1 probability (strictly above).
POSITIVE_THRESHOLD = 0.2
NEGATIVE_THRESHOLD = 0.25

# Vocabulary: minimum number of labelled rows holding a term, and size cap.
MIN_DOC_FREQ = 10
MAX_VOCABULARY = 262_144

# Logistic regression settings of both heads.
REG_PARAM = 1.0
MAX_ITER = 10
TOLERANCE = 1e-6
NUM_FOLDS = 5
DEFAULT_SEED = 42

# Stance codes of the label sheet: 1 positive, 0 neutral, -1 negative, -99 unclear.
STANCE_CODES = ("1", "0", "-1", "-99")

# The label column the sentiment heads learn from.
TARGET_LABEL_COLUMN = "label_leader"
LABEL_COLUMNS = ("label_party_a", "label_party_b", "label_leader")

# What the site shows in place of the text of a deleted comment.
DELETED_BODIES = ("[deleted]", "[removed]")

# The 50 US state names and the District of Columbia, exactly as the state
# report accepts them in an author flair (case and spaces counting).
STATE_NAMES = (
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado",
    "Connecticut", "Delaware", "District of Columbia", "Florida", "Georgia", "Hawaii",
    "Idaho", "Illinois", "Indiana", "Iowa", "Kansas", "Kentucky", "Louisiana", "Maine",
    "Maryland", "Massachusetts", "Michigan", "Minnesota", "Mississippi", "Missouri",
    "Montana", "Nebraska", "Nevada", "New Hampshire", "New Jersey", "New Mexico",
    "New York", "North Carolina", "North Dakota", "Ohio", "Oklahoma", "Oregon",
    "Pennsylvania", "Rhode Island", "South Carolina", "South Dakota", "Tennessee",
    "Texas", "Utah", "Vermont", "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
)

# Regions left out of the state maps.
MAP_EXCLUDED_REGIONS = ("District of Columbia", "Puerto Rico")

# Linear and square-root colour index bounds of the state maps.
POSITIVE_INDEX_BOUNDS = (0.30, 0.45)
NET_INDEX_BOUNDS = (0.25, 0.70)
NEGATIVE_INDEX_BOUNDS = (0.95, 0.75)

# Default cut-over time splitting a comment table into an earlier and a later
# crawl batch for replaying upserts (2018-02-01 00:00 UTC).
SECOND_BATCH_START = 1_517_443_200

# Sampling rate of the quick daily estimate.
SAMPLE_FRACTION = 0.1
