"""Export tests on a dataset small enough to verify by hand."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from claimloom import (
    Caller,
    Dates,
    ExportMode,
    ExportRequest,
    Selection,
    SeverityFilter,
    StoredExport,
    export_rows,
    load_model,
    output_folder,
    run_export,
)
from claimloom.modes import CONTRACT_MODE, STANDARD_MODES
from claimloom.operators.batch import Batch
from claimloom.plans.export import export_batch, get_export_claims
from claimloom.sources.catalogue import CATALOGUE, DENIED_COLUMNS
from claimloom.sources.published import OUTPUT_ROOT_SETTING
from claimloom.sources.scratch import stage, staging_scope
from claimloom.vocabulary import PERIOD, UMR
from tests.small_book import FEBRUARY, JANUARY, KEY_X, KEY_Y, make_claim_x, small_tables
from tests.support import Stopped, to_multiset, settings, values, write_tables

UNFILTERED_REQUEST = ExportRequest(
    Caller("admin"), ["Claim_Reference"], ExportMode("umr")
)
JAN = "RptDate-2024-01-31"
FEB = "RptDate-2024-02-29"


def make_severity_filter(critical, non_critical):
    return SeverityFilter([UMR], critical, non_critical)


# Maps each case name to its request overrides and the expected claim row ids.
ROW_FILTER_CASES = {
    "everything": ({}, [1, 2, 3]),
    "inactive": ({"status": "inactive "}, []),
    "both flags off": ({"severity": make_severity_filter(0, 0)}, [3]),
    "minor errors allowed": ({"severity": make_severity_filter(0, 1)}, [3]),
    "critical errors allowed": ({"severity": make_severity_filter(1, 0)}, [1, 2, 3]),
    "both flags on leave out the clean": (
        {"severity": make_severity_filter(1, 1)},
        [1, 2],
    ),
    "critical alone": ({"severity": make_severity_filter(1, None)}, [1, 2]),
    "one flag off": ({"severity": make_severity_filter(None, 0)}, []),
    "severity is judged after dates": (
        {"severity": make_severity_filter(0, 1), "dates": Dates(periods=[FEBRUARY])},
        [2, 3],
    ),
    "no periods": ({"dates": Dates(periods=[])}, []),
    "period range": ({"dates": Dates(period_range=[date(2023, 1, 1), JANUARY])}, [1]),
    "reversed range includes its last day and overrides periods": (
        {
            "dates": Dates(
                modified_range=[date(2024, 3, 5), date(2024, 3, 1)], periods=[JANUARY]
            )
        },
        [2, 3],
    ),
    "umr in another case": ({"selection": Selection(umrs=["b0002y "])}, [3]),
    "empty selection": ({"selection": Selection(tpas=[])}, []),
    "an alias isn't a group": ({"selection": Selection(tpas=["Acme Ltd"])}, []),
    "a link straight to a group grants nothing": (
        {"selection": Selection(coverholders=["South"])},
        [],
    ),
    "roles are united": (
        {"selection": Selection(coverholders=["North"], underwriters=["Syn B"])},
        [1, 2, 3],
    ),
    "tpa needs a lead": ({"caller": Caller("tpa", ["ACME"])}, [1, 2]),
    "caller without groups": ({"caller": Caller("TPA"), "enforce_access": False}, []),
    "underwriter leads nothing": ({"caller": Caller("Underwriter", ["Syn B"])}, []),
    "underwriter follows": (
        {"caller": Caller("Underwriter", ["Syn B"], "Follow")},
        [1, 2, 3],
    ),
    "lines don't matter unenforced": (
        {"caller": Caller("Underwriter", ["Syn B"]), "enforce_access": False},
        [1, 2, 3],
    ),
    "selection can't widen access": (
        {
            "caller": Caller("Underwriter", ["Syn A"]),
            "selection": Selection(underwriters=["Syn B"]),
        },
        [1, 2],
    ),
    "trusted selection can": (
        {
            "caller": Caller("Underwriter", ["Syn A"]),
            "selection": Selection(underwriters=["Syn B"]),
            "enforce_access": False,
        },
        [1, 2, 3],
    ),
}

# Expected output for claim C1's February row in each mode: group folder, file name prefix, and both billing sums.
EXPECTED_FEBRUARY_FILES = {
    ExportMode(CONTRACT_MODE): [("", "North-B0001X-PD-0-1-USD-2023", 20, 15)],
    ExportMode("umr-risk_code-lloyds_cat_code-section_no"): [
        ("", "North-B0001X-PD-0-1", 20, 15)
    ],
    ExportMode("umr-risk_code-lloyds_cat_code"): [("", "North-B0001X-PD-0", 20, 15)],
    ExportMode("umr-lloyds_cat_code"): [("", "North-B0001X-0", 20, 15)],
    ExportMode("umr-risk_code"): [("", "North-B0001X-PD", 20, 15)],
    ExportMode("umr"): [("", "North-B0001X", 20, 15)],
    ExportMode("section_no"): [("", "1", 20, 15)],
    ExportMode("lloyds_cat_code"): [("", "0", 20, 15)],
    ExportMode("tpa"): [("", "Acme", 20, 15)],
    ExportMode("coverholder"): [("", "North", 20, 15)],
    ExportMode("underwriter"): [("", "A-1", 20, 15), ("", "B-1", 0, 0)],
    ExportMode(): [("", None, 20, 15)],
    ExportMode(folder="Coverholder"): [("North", "North", 20, 15)],
    ExportMode(folder="Underwriter"): [("A-1", "A-1", 20, 15), ("B-1", "B-1", 20, 15)],
    ExportMode(folder="Broker"): [("B0001", "B0001", 20, 15)],
    ExportMode("umr", "TPA"): [("Acme", "North-B0001X", 20, 15)],
}


def test_export_assigns_file_names_numbers_and_billing_sums(small_model):
    assert to_multiset(export_rows(small_model, UNFILTERED_REQUEST)) == to_multiset(
        [
            (1, JAN, "", f"North-B0001X-({JAN})", "C1", KEY_X, 20, 15),
            (2, FEB, "", f"North-B0001X-({FEB})", "C1", KEY_X, 20, 15),
            (3, FEB, "", f"South-B0002Y-({FEB})", "C2", KEY_Y, 0, 0),
        ]
    )


def test_file_name_has_same_number_across_folders(small_model):
    export_df = export_rows(
        small_model, replace(UNFILTERED_REQUEST, mode=ExportMode("umr", "Underwriter"))
    )
    assert values(export_df, "file_number") == [1, 1, 2, 2, 3]


@pytest.mark.parametrize("case", ROW_FILTER_CASES)
def test_single_request_filters(small_model, case):
    overrides, expected = ROW_FILTER_CASES[case]
    assert (
        values(
            get_export_claims(
                small_model, Batch.of(replace(UNFILTERED_REQUEST, **overrides))
            ),
            "id",
        )
        == expected
    )


def test_batched_requests_are_independent(small_model):
    requests = Batch.of(
        *(
            replace(UNFILTERED_REQUEST, **overrides)
            for overrides, _ in ROW_FILTER_CASES.values()
        )
    )
    expected = [
        (request_id, row_id)
        for request_id, (_, ids) in enumerate(ROW_FILTER_CASES.values())
        for row_id in ids
    ]
    assert to_multiset(
        get_export_claims(small_model, requests).select("request_id", "id")
    ) == to_multiset(expected)


def test_file_names_and_billing_sums_for_each_mode(small_model):
    assert set(STANDARD_MODES) < set(EXPECTED_FEBRUARY_FILES)
    exports = export_batch(
        small_model,
        Batch.of(
            *(
                replace(UNFILTERED_REQUEST, mode=mode)
                for mode in EXPECTED_FEBRUARY_FILES
            )
        ),
    )
    for (mode, files), export_df in zip(
        EXPECTED_FEBRUARY_FILES.items(), exports.values()
    ):
        actual_df = export_df.where(
            (col("claim_reference") == "C1") & (col("period_folder") == FEB)
        )
        expected = [
            (folder, f"{prefix}-({FEB})" if prefix else FEB, *sums)
            for folder, prefix, *sums in files
        ]
        columns = "group_folder", "file_name", "current_month_sum", "previous_month_sum"
        assert to_multiset(actual_df.select(*columns)) == to_multiset(expected), mode


def test_unmatched_coverholder_sorts_first_and_null_period_is_dropped(spark, tmp_path):
    claims = [
        make_claim_x(1),
        make_claim_x(2),
        make_claim_x(3, coverholder_name="Nobody"),
        make_claim_x(4, **{PERIOD: None}),
    ]
    model = load_model(
        spark, write_tables(tmp_path, **small_tables() | {"claims": claims})
    )
    export_df = export_rows(model, UNFILTERED_REQUEST).select(
        "file_number", "file_name", "current_month_sum"
    )
    assert to_multiset(export_df) == to_multiset(
        [(1, None, 20), (2, f"North-B0001X-({FEB})", 20)]
    )


def test_exports_all_catalogue_columns_except_denied(small_model):
    export_df = export_rows(
        small_model,
        replace(
            UNFILTERED_REQUEST, columns=[*reversed(CATALOGUE), "id", "Notes", "unknown"]
        ),
    )
    assert export_df.columns[4:-3] == [
        name for name in CATALOGUE if name not in DENIED_COLUMNS
    ]
    assert (len(export_df.columns), len(export_df.collect())) == (157, 3)


def test_batch_supports_different_column_selections(small_model):
    wide_df, narrow_df = export_batch(
        small_model,
        Batch.of(replace(UNFILTERED_REQUEST, columns=CATALOGUE), UNFILTERED_REQUEST),
    ).values()
    assert to_multiset(wide_df.select(*narrow_df.columns)) == to_multiset(narrow_df)
    assert values(wide_df, "reserve_defence_fees") == [None, None, 50]


def test_export_overwrites_only_its_own_table(spark, small_model, home):
    first = StoredExport(home, "first", schema="made_here")
    second = StoredExport(home, "second", schema="made_here")
    run_export(small_model, UNFILTERED_REQUEST, first)
    export_df = run_export(small_model, UNFILTERED_REQUEST, second)

    first.replace(export_df.where(col("claim_reference") == "C2"))
    assert values(spark.table("made_here.export_first"), "claim_reference") == ["C2"]
    first.replace(export_df.select("bdx_key").limit(0))
    assert (spark.table(first.table).columns, spark.table(first.table).count()) == (
        ["bdx_key"],
        0,
    )
    assert values(spark.table(second.table), "claim_reference") == ["C1", "C1", "C2"]


def test_failed_export_leaves_table_unchanged(spark, home):
    def simulate_failure(_):
        raise Stopped

    target = StoredExport(home, "stopped")
    target.replace(spark.range(2))
    with pytest.raises(Stopped):
        target.replace(spark.range(5), before_switch=simulate_failure)
    assert spark.table(target.table).count() == target.folder.read().count() == 2
    target.replace(spark.range(5))
    assert spark.table(target.table).count() == 5


def test_does_not_overwrite_non_export_table(spark, home):
    spark.range(2).write.saveAsTable("default.export_taken")
    with pytest.raises(ValueError, match="isn't a stored export"):
        StoredExport(home, "taken", schema="default").replace(spark.range(5))
    assert spark.table("default.export_taken").count() == 2


@pytest.mark.parametrize("export_id", ["", "x" * 51, None])
def test_rejects_empty_or_too_long_export_id(home, export_id):
    with pytest.raises(ValueError, match="export id"):
        StoredExport(home, export_id)


def test_valid_export_ids_map_to_distinct_tables(spark, home):
    # These ids test for name collisions, path traversal and SQL injection.
    ids = [
        "3f2a-77b1",
        "3f2a_77b1",
        "aB",
        "Ab",
        "2024-02-29",
        "../other",
        "x; drop table y",
        "é" * 50,
    ]
    targets = [StoredExport(home, export_id, schema="free_form") for export_id in ids]
    for row_count, target in enumerate(targets):
        target.replace(spark.range(row_count))
    assert [spark.table(target.table).count() for target in targets] == list(
        range(len(ids))
    )
    assert {target.folder.root.rpartition("/")[0] for target in targets} == {home.root}


def test_run_deletes_own_old_versions_but_only_lists_those_of_other_runs(spark, home):
    home.subfolder("out").replace(spark.range(1))
    folder = home.subfolder("out")
    (earlier_run_version,) = folder.versions()
    for row_count in range(2, 6):
        folder.replace(spark.range(row_count))
    assert [spark.read.parquet(version).count() for version in folder.versions()] == [
        1,
        4,
        5,
    ]
    assert folder.superseded() == [earlier_run_version, folder.versions()[1]]


def test_output_folder_uses_configured_root(spark, home):
    with settings(spark, {OUTPUT_ROOT_SETTING: home.root}):
        assert output_folder(spark, None).root == home.root
    assert output_folder(spark, None).root != output_folder(spark, None).root


def test_staged_files_are_deleted_on_scope_exit(spark):
    outer_df = stage(spark.range(3))
    with staging_scope():
        files = stage(spark.range(3)).inputFiles()
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert outer_df.count() == 3
