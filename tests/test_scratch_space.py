"""Tests that intermediate job data stays small on disk and in shuffles."""

import re
from matchmart.sources.documents import AuditedDocuments
from tests.building import make_history_entry, history, make_response, table
from tests.comparing import to_sorted_rows


def test_parsed_documents_are_stored_as_zstd_parquet(spark):
    responses = table(
        spark, "player_docs", [make_response(1, "a", history(make_history_entry(1)))]
    )
    parsed = AuditedDocuments({"player_docs": responses}).parsed("player_docs")
    assert parsed.inputFiles() and all(
        path.endswith(".zstd.parquet") for path in parsed.inputFiles()
    )
    assert to_sorted_rows(parsed, "url", "verdict") == [("a", "ok")]
