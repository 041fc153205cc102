"""Synthetic test data for a three-match season, small enough to verify by hand."""

from datetime import date

from tests.building import (
    REPORTS_URL,
    make_element,
    make_history_entry,
    history,
    make_report_line,
    player_url,
    make_report_link,
    make_report_page,
    make_response,
    make_schedule_page,
    snapshot,
)

OPENER = "1-Top-League"
RETURN_MATCH = "2-Top-League"
NEVER_FETCHED = "3-Top-League"
HARBOUR, HILLSIDE = 7, 1


def make_season_tables() -> dict[str, list[dict]]:
    """Build the source tables for the test season.

    Harbour lose 0–2 at home to Hillside and draw the return match; the third report is missing.
    Player 162 never plays, Newcomer is not in the crosswalk, player 30 has since transferred to
    Hillside, and player 99's document is truncated.
    """
    schedule = make_schedule_page(
        (
            1,
            "2022-08-05",
            "Harbour",
            0.9,
            "0–2",
            1.0,
            "Hillside",
            make_report_link(OPENER),
        ),
        (
            2,
            "2022-08-13",
            "Hillside",
            0.0,
            "10–10",
            "",
            "Harbour",
            make_report_link(RETURN_MATCH),
        ),
        (
            "Cup",
            "2022-08-20",
            "Harbour",
            1.0,
            "abandoned",
            1.0,
            "Hillside",
            make_report_link(NEVER_FETCHED),
        ),
        (
            3,
            "2022-08-21",
            "Harbour",
            1.0,
            "1–0",
            1.0,
            "Unlisted",
            make_report_link("4-Top-League"),
        ),
    )
    opener_report = make_report_page(
        [
            make_report_line("Two Roles", pos="RW,AM"),
            make_report_line("Newcomer"),
            make_report_line("Mover"),
        ],
        [
            make_report_line("Winger", xg=0.6, xa=0.1, pos="LW"),
            make_report_line("Late Sub", mins=1),
        ],
    )
    crosswalk = {"Two Roles_7": 159, "Mover_7": 30, "Winger_1": 19, "Late Sub_1": 18}
    team_by_player = {
        159: HARBOUR,
        162: HARBOUR,
        99: HARBOUR,
        30: HILLSIDE,
        19: HILLSIDE,
        18: HILLSIDE,
    }
    history_by_player = {
        159: history(
            make_history_entry(159, opponent=HILLSIDE, minutes=90, total_points=-1)
        ),
        162: history(
            make_history_entry(162, opponent=HILLSIDE, minutes=0, total_points=0)
        ),
        99: history(make_history_entry(99))[:-5],
        30: history(
            make_history_entry(30, opponent=HILLSIDE, minutes=90, total_points=2)
        ),
        19: history(
            make_history_entry(19, minutes=90, total_points=8),
            make_history_entry(
                19, gw=2, kickoff="2022-08-13T23:30:00Z", minutes=45, total_points=1
            ),
        ),
        18: history(make_history_entry(18, minutes=1, total_points=1)),
    }
    teams = [
        dict(id=HARBOUR, code=31, name="Harbour, The"),
        dict(id=HILLSIDE, code=3, name="Hillside FC"),
    ]
    snapshot_body = snapshot(
        *(
            make_element(player_id, team_id)
            for player_id, team_id in team_by_player.items()
        ),
        teams=teams
    )
    fixtures = [
        (5, 1, OPENER, HARBOUR, HILLSIDE),
        (13, 2, RETURN_MATCH, HILLSIDE, HARBOUR),
    ]
    fixtures += [
        (20, 3, NEVER_FETCHED, HARBOUR, HILLSIDE),
        (27, 4, None, HILLSIDE, HARBOUR),
    ]
    return dict(
        schedule_pages=[make_response(1, "schedule", schedule)],
        report_pages=[
            make_response(1, REPORTS_URL + OPENER, opener_report),
            make_response(
                2,
                REPORTS_URL + RETURN_MATCH,
                make_report_page(
                    [make_report_line("Winger", mins=45)],
                    [make_report_line("Two Roles")],
                ),
            ),
        ],
        snapshot_docs=[make_response(1, "snapshot", snapshot_body)],
        player_docs=[
            make_response(player_id, player_url(player_id), body)
            for player_id, body in history_by_player.items()
        ],
        team_map=[
            dict(team_name="Harbour", team_id=HARBOUR, team_code=31),
            dict(team_name="Hillside", team_id=HILLSIDE, team_code=3),
        ],
        player_map=[
            dict(name_key=key, player_id=player_id)
            for key, player_id in crosswalk.items()
        ],
        fixture_list=[
            dict(
                league_id=1,
                match_date=date(2022, 8, day),
                gw=gw,
                url_code=code,
                home_id=home,
                away_id=away,
            )
            for day, gw, code, home, away in fixtures
        ],
        appearance_store=[
            dict(appearance_key="19_1_7", player_id=19, player="Old Spelling", xg=0.2),
            dict(appearance_key="19.0_1_7", player_id=19, player="Malformed", xg=0.3),
        ],
    )
