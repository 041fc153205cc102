"""Compare each query that has a SQL equivalent with DuckDB's result on the sample data."""

import pytest

from matchmart.cli import discover_commands
from matchmart.statements import has_statement
from tests.comparing import assert_matches_sql

STATEMENT_BY_COMMAND = {
    name: name for name in discover_commands() if has_statement(name)
}
# Excluded because its run date defaults to today; `refresh_saved_season` runs it with an explicit date.
del STATEMENT_BY_COMMAND["refresh_warehouse"]


@pytest.mark.parametrize("query", STATEMENT_BY_COMMAND)
def test_query_matches_reference_sql(spark, sample, query):
    assert_matches_sql(
        discover_commands()[query](spark, sample), STATEMENT_BY_COMMAND[query], sample
    )
