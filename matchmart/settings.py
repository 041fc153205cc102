"""Default dates of the season being loaded, and the rules of the fantasy game."""

from datetime import date

SEASON_START = date(2022, 8, 5)
FIRST_INGESTION_DAY = date(2022, 9, 10)
LAST_SAVED_DAY = date(2022, 9, 25)

# Models train on archive data before this date and predict from this date onward.
TRAINING_CUTOFF = date(2022, 3, 1)

# Players per position in a squad, and the minimum and maximum per position in a starting eleven.
SQUAD_POSITION_QUOTAS = {"GKP": 2, "DEF": 5, "MID": 5, "FWD": 3}
MIN_STARTERS = {"GKP": 1, "DEF": 3, "MID": 2, "FWD": 1}
MAX_STARTERS = {"GKP": 1, "DEF": 5, "MID": 5, "FWD": 3}
NUM_STARTERS = 11
BUDGET = 1000
CLUB_LIMIT = 3

# Minimum minutes per match to earn clean-sheet points, and per season to count as a regular player.
FULL_APPEARANCE_MINUTES = 60
MIN_REGULAR_PLAYER_MINUTES = 450
