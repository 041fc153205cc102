"""Tests for charset detection and decoding of saved pages. The mislabelled and corrupted pages are synthetic."""

import codecs
from urllib.parse import quote

import pytest

from matchmart.jobs.importing import import_reports, import_saved_pages
from matchmart.plans.appearances import resolve_player_ids
from matchmart.schemas import RESPONSE_SCHEMA
from matchmart.sinks.warehouse import ParquetWarehouse
from matchmart.sources.charsets import decode_documents
from matchmart.sources.queries import report_player_rows
from tests.building import (
    BASE_TIME,
    REPORTS_URL,
    make_report_line,
    make_report_page,
    table,
)
from tests.comparing import to_sorted_rows

# Each case is (page text, codec used to encode it, expected detected charset).
DECODABLE_CASES = [
    ("Zoë Йона", "utf-8", "utf-8"),
    ("", "utf-8", "utf-8"),
    ("<meta charset=Windows-1252>Zoë’s", "cp1252", "windows-1252"),
    ("<meta charset=' latin1 '/>Š€", "cp1252", "windows-1252"),
    ("<meta charset=iso-8859-2/>Łukasz", "iso8859-2", "iso-8859-2"),
    (
        "<META content=\"text/html;CHARSET = 'KOI8-R'\" HTTP-EQUIV=content-type>Йона",
        "koi8-r",
        "koi8-r",
    ),
    ("<meta charset=Shift_JIS>香川①", "cp932", "shift_jis"),
    ("<meta charset=gb2312>武磊", "gbk", "gb18030"),
    ("<meta charset=x-sjis>香川", "cp932", "shift_jis"),
    ("<meta charset=windows-949>손흥민", "cp949", "euc-kr"),
    ("<meta charset=big5-hkscs>陳喆", "big5hkscs", "big5"),
    ("<meta charset=csbig5>陳", "big5", "big5"),
    ("<meta charset=X-CP1251>Йона", "cp1251", "windows-1251"),
    ("<meta charset=x-mac-cyrillic>Йона", "mac-cyrillic", "x-mac-cyrillic"),
    ("<meta charset=iso88592>Łukasz", "iso8859-2", "iso-8859-2"),
    ("<meta charset=unicode-1-1-utf-8>Zoë", "utf-8", "utf-8"),
    ("<meta charset=cp1251><meta charset=utf-8>Йона", "cp1251", "windows-1251"),
    (
        "<meta charset=''><meta name=x content='charset=koi8-r'><metadata charset=koi8-r>Йона",
        "utf-8",
        "utf-8",
    ),
    (
        "<!-- <meta charset=koi8-r> --><script>'<meta charset=koi8-r>'</script>Йона",
        "utf-8",
        "utf-8",
    ),
    (
        f"<title>{'é' * 5000}</title><meta charset=windows-1250>Čech",
        "cp1250",
        "windows-1250",
    ),
    ("<meta charset=utf-16>Zoe\u0308", "utf-8", "utf-8"),
    *(
        ("\ufeff<meta charset=koi8-r>Йона 😀", codec, codec)
        for codec in ("utf-8", "utf-16le", "utf-16be")
    ),
]


def decoded(spark, contents, **options) -> list[tuple]:
    raw_df = spark.createDataFrame(enumerate(contents), "number int, content binary")
    return [row[1:] for row in to_sorted_rows(decode_documents(raw_df, **options))]


def test_charset_precedence_is_bom_then_first_declaration_then_utf8(spark):
    actual = decoded(spark, [text.encode(codec) for text, codec, _ in DECODABLE_CASES])
    assert actual == [
        (text.removeprefix("\ufeff"), charset, "ok")
        for text, _, charset in DECODABLE_CASES
    ]


def test_pages_with_invalid_bytes_or_unknown_charset_are_kept_and_flagged(spark):
    unknown_charset_pages = [
        f"<meta charset={label}>é"
        for label in ("runes", "zlib", "unicode_escape", "\0")
    ]
    contents = [
        None,
        b"Zo\xeb",
        codecs.BOM_UTF16_LE + b"a\0b",
        *(page.encode() for page in unknown_charset_pages),
    ]
    assert decoded(spark, contents) == [
        (None, None, "ok"),
        ("Zo\ufffd", "utf-8", "undecodable"),
        ("a\ufffd", "utf-16le", "undecodable"),
        *((page, "utf-8", "unknown_charset") for page in unknown_charset_pages),
    ]


def test_fallback_charset_applies_only_to_clearly_non_utf8_content(spark):
    expected = {
        b"Zo\xeb \x8aimon": ("Zoë Šimon", "windows-1252", "assumed_charset"),
        b"<meta charset=utf-8>Zo\xeb!": (
            "<meta charset=utf-8>Zoë!",
            "windows-1252",
            "assumed_charset",
        ),
        b"<meta charset=koi8-r>\xeb!": ("<meta charset=koi8-r>К!", "koi8-r", "ok"),
        "Zoë".encode(): ("Zoë", "utf-8", "ok"),
        "Zoë".encode() + b"\xff!": ("Zoë\ufffd!", "utf-8", "undecodable"),
        "Zoë".encode()[:-1]: ("Zo\ufffd", "utf-8", "undecodable"),
        codecs.BOM_UTF8 + b"\xeb!": ("\ufffd!", "utf-8", "undecodable"),
        b"\x81!": ("\ufffd!", "utf-8", "undecodable"),
    }
    assert decoded(spark, list(expected), fallback_charset="Latin1") == list(
        expected.values()
    )
    with pytest.raises(ValueError, match="runes"):
        decoded(spark, [b""], fallback_charset="runes")


def test_meta_charset_in_json_is_ignored(spark):
    document = '{"news": "<meta charset=koi8-r>Йона"}'
    assert decoded(spark, [document.encode()], is_html=False) == [
        (document, "utf-8", "ok")
    ]


def test_windows_1252_report_preserves_accents_and_resolves_player_id(spark, tmp_path):
    (tmp_path / "pages").mkdir()
    page = "<meta charset=windows-1252>" + make_report_page(
        [make_report_line("Zoë Šimon")], [make_report_line("&#1049;она")]
    )
    (tmp_path / "pages" / quote(REPORTS_URL + "a", safe="")).write_bytes(
        page.encode("cp1252", "xmlcharrefreplace")
    )
    imported_df = import_saved_pages(
        spark, f"{tmp_path}/pages", f"{tmp_path}/warehouse"
    )
    assert to_sorted_rows(imported_df.drop("fetch_id")) == [
        (REPORTS_URL + "a", "windows-1252", ["Zoë Šimon", "Йона"])
    ]
    players_df = report_player_rows(spark, f"{tmp_path}/warehouse").selectExpr(
        "player", "7 AS team_id"
    )
    crosswalk_df = table(
        spark, "player_map", [dict(name_key="Zoë Šimon_7", player_id=19)]
    )
    resolved_df = resolve_player_ids(players_df, crosswalk_df)
    assert to_sorted_rows(resolved_df, "player", "player_id") == [
        ("Zoë Šimon", 19),
        ("Йона", None),
    ]


def test_report_without_declared_charset_uses_fallback_and_is_flagged(spark, tmp_path):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "a").write_bytes(
        make_report_page([make_report_line("Zoë Šimon")]).encode("cp1252")
    )
    warehouse = ParquetWarehouse(spark, f"{tmp_path}/warehouse")
    imported_df = import_saved_pages(
        spark, f"{tmp_path}/pages", warehouse, "windows-1252"
    )
    assert to_sorted_rows(imported_df, "charset", "players") == [
        ("windows-1252", ["Zoë Šimon"])
    ]
    assert to_sorted_rows(warehouse.read("misread_report_pages"), "url", "verdict") == [
        ("a", "assumed_charset")
    ]


def test_reimport_adds_no_duplicates_and_preserves_misread_pages(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path))

    def run_import(*pages: tuple) -> list[tuple]:
        rows = [
            (fetch_id, url, BASE_TIME, 200, content) for fetch_id, url, content in pages
        ]
        schema = "fetch_id bigint, url string, fetched_at timestamp_ntz, status int, content binary"
        return to_sorted_rows(
            import_reports(spark.createDataFrame(rows, schema), warehouse),
            "fetch_id",
            "players",
        )

    valid = (
        1,
        "a",
        make_report_page([make_report_line("B"), make_report_line("A")]).encode(),
    )
    undecodable = (2, "b", b"\xff<p>Back soon")
    assert run_import(valid, valid, undecodable) == [(1, ["B", "A"]), (2, [])]
    assert run_import(valid, (3, "a", None)) == [(1, ["B", "A"]), (3, [])]
    assert (
        dict(warehouse.read("report_pages").dtypes) == RESPONSE_SCHEMA
        and warehouse.read("report_pages").count() == 3
    )
    assert to_sorted_rows(warehouse.read("misread_report_pages"), "url", "verdict") == [
        ("b", "undecodable")
    ]
