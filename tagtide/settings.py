"""Date ranges and other study parameters, used as job defaults."""

from datetime import date

# First day of the question history.
HISTORY_START = date(2008, 1, 1)

# First day of the daily time series that track the rise of AI.
AI_ERA_START = date(2017, 1, 1)

# Start date and languages for the comparisons around AI model releases.
RELEASE_ERA_START = date(2020, 1, 1)
FOCUS_LANGUAGES = ("python", "javascript", "java", "c#", "r", "scala", "rust")

# The first month in which chat assistants were in wide use.
AI_ASSISTANTS_START = date(2022, 12, 1)

# Start date of the lake, and cutover date from the backfill to the daily feed.
LAKE_START = date(2022, 9, 1)
DAILY_FEED_START = date(2026, 6, 17)

# Creation time range requested by the per-language crawl, in epoch seconds (inclusive bounds).
CRAWL_WINDOW = (1664085392, 1781686510)

# The crawl stops when the remaining API quota drops below this many calls.
MINIMUM_QUOTA = 10

# Models are trained on questions created before this date and score the rest.
TRAINING_END = date(2021, 1, 1)

# Seed for all random initialisation, so that a rerun on the same input gives the same model.
RANDOM_SEED = 20080101
