"""Feature expressions shared across models."""

from creaseline.functions.cricket import WICKETS_PER_INNINGS

# Indicator features for formats whose scoring differs from the baseline, a men's twenty-over match.
FORMAT_FEATURES = {
    "long": "int(overs > 20)",
    "short": "int(overs < 20)",
    "women": "int(gender = 'female')",
}

WICKETS_IN_HAND = f"greatest({WICKETS_PER_INNINGS} - wickets_down, 0)"

# Fraction of the innings' overs completed, clamped to [0, 1].
INNINGS_PROGRESS = "least(greatest(try_divide(over_number, overs), 0), 1)"
