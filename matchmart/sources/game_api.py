"""Parse game API documents: one snapshot per league and one scoring history per player."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.parsing import to_number, to_utc_time
from matchmart.schemas import COUNT_COLUMNS, ICT_COLUMNS
from matchmart.sources.json_documents import parse_record_arrays
from matchmart.sources.responses import is_usable

# Array and field names follow the API, where an element is a player and an element type is a position.
SNAPSHOT_ARRAYS = {
    "elements": {
        **dict.fromkeys(("code", "id", "element_type", "team", "team_code"), "bigint"),
        "now_cost": "int",
        **dict.fromkeys(
            ("web_name", "selected_by_percent", "first_name", "second_name"), "string"
        ),
    },
    "teams": {
        **dict.fromkeys(("code", "id"), "bigint"),
        **dict.fromkeys(("name", "short_name"), "string"),
        **dict.fromkeys(("played", "win", "draw", "loss", "position", "points"), "int"),
    },
    "element_types": {
        "id": "bigint",
        **dict.fromkeys(
            ("singular_name", "singular_name_short", "plural_name"), "string"
        ),
    },
}
HISTORY_FIELDS = {
    **dict.fromkeys(("element", "fixture", "opponent_team"), "bigint"),
    **dict.fromkeys(
        ("round", "total_points", "minutes", *COUNT_COLUMNS, "selected"), "int"
    ),
    **dict.fromkeys(("kickoff_time", *ICT_COLUMNS), "string"),
    "value": "int",
    "was_home": "boolean",
}
DECLARED_ARRAYS = {
    "snapshot_docs": SNAPSHOT_ARRAYS,
    "player_docs": {"history": HISTORY_FIELDS},
}

# API history fields mapped to their data model column names, where the two differ.
MODEL_COLUMN_NAMES = {
    "element": "player_id",
    "fixture": "fixture_id",
    "opponent_team": "opponent_id",
    "round": "gw",
    "total_points": "points",
    "value": "price",
}


def parse_snapshots(responses: DataFrame) -> DataFrame:
    """Parse each snapshot, adding `elements`, `teams`, `element_types` and `verdict` columns."""
    return parse_record_arrays(responses, SNAPSHOT_ARRAYS)


def parse_histories(responses: DataFrame) -> DataFrame:
    """Parse each player document, adding `history` and `verdict` columns."""
    return parse_record_arrays(responses, DECLARED_ARRAYS["player_docs"])


def explode_entries(
    documents: DataFrame, array_col: str, *passthrough_cols: str
) -> DataFrame:
    """Explode an array in the usable documents into rows of `passthrough_cols`, `entry_no` and the entry's fields."""
    exploded = documents.where(is_usable()).select(
        *passthrough_cols, F.posexplode(array_col).alias("entry_no", "entry")
    )
    return exploded.select(*passthrough_cols, "entry_no", "entry.*")


def extract_history_rows(histories: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one typed row per history entry, with data model column names followed by `passthrough_cols`."""
    return extract_history_rows_with_context(histories, *passthrough_cols).drop(
        "price", "was_home"
    )


def extract_history_rows_with_context(
    histories: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Like `extract_history_rows`, but include the player's `price` and `was_home`, both known at kickoff."""
    renamed = explode_entries(
        histories, "history", "url", *passthrough_cols
    ).withColumnsRenamed(MODEL_COLUMN_NAMES)
    return renamed.select(
        *("url", "entry_no", "player_id", "fixture_id", "opponent_id"),
        to_utc_time(F.col("kickoff_time")).alias("kickoff_time"),
        *("gw", "points", "minutes", *COUNT_COLUMNS),
        *(to_number(F.col(name)).alias(name) for name in ICT_COLUMNS),
        *("selected", "price", "was_home"),
        *passthrough_cols,
    )
