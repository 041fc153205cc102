"""Declared schemas of the input tables."""

# Integer scoring fields and decimal indices that the game API reports per fixture.
COUNT_COLUMNS = (
    "goals_scored",
    "assists",
    "clean_sheets",
    "goals_conceded",
    "own_goals",
    "penalties_saved",
    "penalties_missed",
    "yellow_cards",
    "red_cards",
    "saves",
    "bonus",
    "bps",
)
ICT_COLUMNS = ("influence", "creativity", "threat", "ict_index")

RESPONSE_SCHEMA = {
    "fetch_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "status": "int",
    "body": "string",
}

APPEARANCE_SCHEMA = {
    "appearance_key": "string",
    "player_id": "bigint",
    "team_id": "bigint",
    "opponent_id": "bigint",
    "gw": "int",
    "extract_date": "date",
    "match_date": "date",
    "player": "string",
    "pos": "string",
    "mins": "int",
    "gls": "int",
    "ast": "int",
    "xg": "double",
    "npxg": "double",
    "xa": "double",
}

INPUT_SCHEMAS = {
    "schedule_pages": {**RESPONSE_SCHEMA, "competition": "string"},
    "report_pages": RESPONSE_SCHEMA,
    "snapshot_docs": RESPONSE_SCHEMA,
    "player_docs": RESPONSE_SCHEMA,
    "team_map": {"team_name": "string", "team_id": "bigint", "team_code": "bigint"},
    "player_map": {"name_key": "string", "player_id": "bigint"},
    "fixture_list": {
        "league_id": "bigint",
        "match_date": "date",
        "gw": "int",
        "url_code": "string",
        "home_id": "bigint",
        "away_id": "bigint",
    },
    "mapping_files": {
        "file_path": "string",
        "kind": "string",
        "modified_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "appearance_store": APPEARANCE_SCHEMA,
    "appearance_batches": {
        "row_id": "bigint",
        "batch_id": "bigint",
        **APPEARANCE_SCHEMA,
    },
    "match_archive": {
        "fixture_id": "bigint",
        "league_id": "bigint",
        "competition": "string",
        "gw": "int",
        "match_date": "date",
        "home_id": "bigint",
        "away_id": "bigint",
        "home_goals": "int",
        "away_goals": "int",
        "home_xg": "double",
        "away_xg": "double",
    },
    "player_archive": {
        "player_id": "bigint",
        "fixture_id": "bigint",
        "league_id": "bigint",
        "competition": "string",
        "gw": "int",
        "kickoff_time": "timestamp_ntz",
        "team_id": "bigint",
        "opponent_id": "bigint",
        "was_home": "boolean",
        "position_code": "string",
        **dict.fromkeys(
            ("price", "selected", "minutes", "points", *COUNT_COLUMNS), "int"
        ),
        **dict.fromkeys((*ICT_COLUMNS, "xg", "npxg", "xa"), "double"),
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
