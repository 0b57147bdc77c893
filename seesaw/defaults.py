"""Default configuration for the jobs."""

# Seasons to ingest and report on, and the default season type.
SEASONS = ("2018-19", "2019-20", "2020-21", "2021-22", "2022-23", "2023-24")
REGULAR_SEASON = "Regular Season"

# The prediction target: both teams led by at least this many points at some moment.
LABEL = "both_teams_led_5plus"
LEAD_THRESHOLD = 5

# Rolling window sizes, in games: for most form metrics, for box score means, and for the means in the live store.
FORM_WINDOW = 10
MEAN_WINDOWS = (10, 20)
LIVE_MEAN_WINDOWS = (5, 10, 20)

# Train/validation/test split ratios, number of cross-validation folds, and global random seed.
SPLIT_RATIOS = (0.7, 0.15, 0.15)
FOLDS = 5
SEED = 42
