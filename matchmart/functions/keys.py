"""String join keys and URLs that link the two sources. A key is null if any of its components is null."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(column_name: str) -> Column:
    return F.col(column_name).cast("string")


def name_key() -> Column:
    """Build the crosswalk key `<player>_<team_id>`, since player names in reports are not unique across teams."""
    return F.concat(F.col("player"), F.lit("_"), _text("team_id"))


def appearance_key() -> Column:
    """Build the composite join key `<player_id>_<gw>_<opponent_id>`, since the sources share no fixture ID."""
    return F.concat(
        _text("player_id"), F.lit("_"), _text("gw"), F.lit("_"), _text("opponent_id")
    )


@dataclass(frozen=True)
class Sites:
    """Base URLs and paths of the documents in the request logs."""

    report_site: str = "https://reports.example"
    report_path: str = "/en/matches/"
    player_endpoint: str = "https://game.example/api/element-summary/"

    def match_link(self, url_code: Column) -> Column:
        """Build the site-relative report link for a URL code."""
        return F.concat(F.lit(self.report_path), url_code)

    def report_url(self, match_link: Column) -> Column:
        """Build the absolute URL for a site-relative report link."""
        return F.concat(F.lit(self.report_site), match_link)

    def player_url(self, player_id: Column) -> Column:
        """Build the URL of a player's scoring history."""
        return F.concat(
            F.lit(self.player_endpoint), player_id.cast("string"), F.lit("/")
        )


DEFAULT_SITES = Sites()
