"""Tests for edge-case handling in the three reports built from deduplicated claims."""

from datetime import date

from claimloom import Caller
from claimloom.jobs.loading.deduplicated_reports import reports_from_deduplicated_claims
from claimloom.vocabulary import (
    PERIOD,
    PERIOD_FIELD,
    STORED_CONTRACT_KEY,
    STORED_SECTION_KEY,
    UMR,
)
from tests.small_book import KEY_X, make_claim_x, make_claim_y, small_tables
from tests.support import assert_matches_sql, values, write_tables

ADMIN = Caller("admin")


def test_reports_handle_duplicate_rows_and_null_keys(spark, tmp_path, home):
    tables = small_tables()
    tables["claims"] += [
        make_claim_y(3),
        make_claim_y(4, claim_reference="reserved only", reserve_fees=None),
        make_claim_y(5, claim_reference="open only", claim_status=None),
        make_claim_y(
            6,
            **{
                STORED_CONTRACT_KEY: KEY_X,
                STORED_SECTION_KEY: None,
                PERIOD: date(2024, 3, 31),
            }
        ),
        make_claim_x(7, **{STORED_CONTRACT_KEY: None, PERIOD: date(2024, 4, 30)}),
        make_claim_x(8, **{UMR: None}),
        make_claim_x(9, **{PERIOD: None}),
    ]
    data_dir = write_tables(tmp_path / "data", **tables)
    reconciled_df = reports_from_deduplicated_claims(spark, data_dir, home.root)
    assert (
        assert_matches_sql(reconciled_df, data_dir, "reports_from_deduplicated_claims")
        == 2
    )
    facets_df = home.subfolder("deduplicated_filters").read()
    periods = values(facets_df.where(facets_df.field == PERIOD_FIELD), "field_name")
    assert periods == ["2024-01-31", "2024-02-29", "2024-03-31"]
