"""Keys, units and thresholds shared by all jobs."""

from collections.abc import Collection, Mapping

# A series is one meter's readings: gross output (production) or surplus sent to the grid
# (injection).
SERIES_KEYS = ["site_id", "kind"]
INJECTION = "injection"
PRODUCTION = "production"
KINDS = (INJECTION, PRODUCTION)

# Meters report energy per 15-minute interval, called a slot.
SLOT_MINUTES = 15
SLOTS_PER_HOUR = 60 // SLOT_MINUTES
SLOTS_PER_DAY = 24 * SLOTS_PER_HOUR

KWH_PER_MWH = 1000

# Season name -> month numbers.
Seasons = Mapping[str, Collection[int]]
SEASONS: Seasons = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}

# Consecutive missing slots count as an outage if they span at least two days.
OUTAGE_SLOTS = 2 * SLOTS_PER_DAY

# Exclusive upper bounds on a series' percentage of missing data. The first matching grade applies.
GRADE_LIMITS = {"good": 2, "warn": 15}
WORST_GRADE = "bad"

# Minimum meter readings and hourly irradiance samples for a day to count as complete. The readings
# threshold allows for the 23-hour day at the spring DST transition.
FULL_DAY_MIN_READINGS = 23 * SLOTS_PER_HOUR
FULL_DAY_MIN_SAMPLES = 22

# Default year range (inclusive) for comparing production with irradiance.
COMPARISON_YEARS = (2018, 2023)
