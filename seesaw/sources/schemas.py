"""Explicit feed schemas. Schema inference is never used, so game IDs remain strings and keep their leading zeros."""

# Box score statistics: points, field goals attempted and made, three-pointers made, free throws attempted and made,
# offensive and defensive rebounds, assists, turnovers, steals, blocks and fouls.
BOX_SCORE_STATS = (
    "pts",
    "fga",
    "fgm",
    "fg3m",
    "fta",
    "ftm",
    "oreb",
    "dreb",
    "ast",
    "tov",
    "stl",
    "blk",
    "pf",
)

# Pre-game features in the analysts' ``game_features`` table.
_FEATURE_TYPES = {
    "spread_line": "double",
    "total_line": "double",
    "rating_gap": "double",
    "swing_index": "double",
    "injury_impact": "double",
    "travel_km": "double",
    "tickets_sold": "bigint",
    "referee_foul_rate": "double",
    "is_rivalry": "int",
    "period_minutes": "int",
}
GAME_FEATURES = tuple(_FEATURE_TYPES)

_BOX_SCORE_FIELDS = ", ".join(f"{name} bigint" for name in BOX_SCORE_STATS)
_FEATURE_FIELDS = ", ".join(
    f"{name} {data_type}" for name, data_type in _FEATURE_TYPES.items()
)

FEED_SCHEMAS = {
    "teams": "team_id bigint, abbr string, full_name string",
    "players": "player_id bigint, full_name string",
    "games": (
        "game_id string, team_id bigint, season string, season_type string, game_date date, matchup string, "
        "fetched_at timestamp_ntz"
    ),
    "plays": (
        "game_id string, seq bigint, period_no int, player_name string, description string, home_score string, "
        "away_score string, score_margin string, home_abbr string, fetched_at timestamp_ntz"
    ),
    "play_files": "path string, home_abbr string, content string",
    "team_games": (
        "game_id string, team_id bigint, season string, game_date date, matchup string, wl string, "
        f"plus_minus double, minutes double, {_BOX_SCORE_FIELDS}, fetched_at timestamp_ntz"
    ),
    "box_teams": f"game_id string, team_id bigint, {_BOX_SCORE_FIELDS}, fetched_at timestamp_ntz",
    "box_players": (
        f"game_id string, team_id bigint, player_id bigint, remark string, {_BOX_SCORE_FIELDS}, fetched_at timestamp_ntz"
    ),
    "game_features": f"game_id string, game_date date, both_teams_led_5plus boolean, {_FEATURE_FIELDS}",
    "prediction_log": (
        "game_id string, model string, split string, y_pred boolean, y_prob double, scored_at timestamp_ntz"
    ),
    "landed_files": "path string, content string",
    "injury_reports": "game_id string, team_id bigint, player_id bigint, status string, reported_at timestamp_ntz",
    "arenas": "team_id bigint, valid_from date, arena_name string, latitude double, longitude double",
    "odds_quotes": "game_id string, bookmaker string, odds_yes int, odds_no int, quoted_at timestamp_ntz",
}

# Deduplication keys: rows of a feed that match on these columns are duplicates.
ROW_KEYS = {
    "games": ("game_id", "team_id", "fetched_at"),
    "plays": ("game_id", "seq", "fetched_at"),
    "team_games": ("game_id", "team_id", "fetched_at"),
    "box_teams": ("game_id", "team_id", "fetched_at"),
    "box_players": ("game_id", "player_id", "fetched_at"),
    "game_features": ("game_id",),
    "prediction_log": ("game_id", "model"),
}

# Feeds in which a fetch replaces the whole game, mapped to the column that identifies a row within one fetch.
GAME_DETAIL_KEYS = {"plays": "seq", "box_teams": "team_id", "box_players": "player_id"}

# Label columns shared by all tables that store game labels.
LABEL_FIELDS = (
    "both_teams_led_5plus boolean, home_max_lead bigint, away_max_lead bigint, total_lead_changes bigint, "
    "game_volatility_score double, threshold bigint"
)
