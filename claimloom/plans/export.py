"""Export plan: select claims rows, assign them to output files and add billing totals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from claimloom.arguments import (
    Caller,
    Dates,
    InvalidArgument,
    Selection,
    SeverityFilter,
    validate_choice,
    set_frozen_fields,
    validate_tuple,
)
from claimloom.functions.keys import contract_key
from claimloom.functions.money import null_to_zero
from claimloom.functions.status import STATUS_OPTIONS, matches_option
from claimloom.model import Model
from claimloom.modes import ExportMode
from claimloom.operators.access import (
    filter_export_scope,
    filter_selected_underwriters,
    filter_visible_rows,
)
from claimloom.operators.batch import REQUEST_ID, Batch
from claimloom.operators.billing import BILLING_SUMS, billing_totals, get_anchor_months
from claimloom.operators.claims import filter_claims_in_scope
from claimloom.operators.files import (
    FILE_LABELS,
    with_export_paths,
    file_key,
    number_file_keys,
    with_export_key,
    with_label_names,
)
from claimloom.operators.joins import join_distinct, join_skewed
from claimloom.operators.parties import filter_party_names
from claimloom.operators.severity import filter_severity
from claimloom.sources.catalogue import CATALOGUE, select_export_columns
from claimloom.sources.export_store import StoredExport
from claimloom.sources.parallelism import bounded_tasks
from claimloom.sources.scratch import stage, staging_scope
from claimloom.vocabulary import (
    COVERHOLDER,
    PERIOD,
    REPORTED_NAME_COLUMNS,
    TPA,
    UMR,
    UNDERWRITER,
)

COLUMNS_PER_WEIGHT = 10
# Most requests in a large batch select few rows, so the weight is capped to keep tasks from getting too small.
LIGHTEST, HEAVIEST = 2, 16


@dataclass(frozen=True)
class ExportRequest:
    """Parameters for a single export.

    If the caller selects nothing for its own role, the selection defaults to its own groups. `enforce_access` restricts
    the whole selection to the caller's sections; without it, a caller who selects another party gets that party's rows.
    """

    caller: Caller
    columns: Sequence[str]
    mode: ExportMode = ExportMode()
    status: str = "All"
    selection: Selection = Selection()
    dates: Dates = Dates()
    severity: SeverityFilter | None = None
    enforce_access: bool = True

    def __post_init__(self) -> None:
        columns = select_export_columns(validate_tuple("columns", self.columns, str))
        if not columns:
            raise InvalidArgument("columns", "none of them can be exported")
        if self.mode.folder in CATALOGUE and self.mode.folder not in columns:
            raise InvalidArgument(
                "folder", f"{self.mode.folder} must be among the exported columns"
            )
        set_frozen_fields(
            self,
            columns=columns,
            status=validate_choice("status", self.status, STATUS_OPTIONS),
        )

    @property
    def effective_selection(self) -> Selection:
        return self.selection.with_default(self.caller)


def run_export(
    model: Model,
    request: ExportRequest,
    target: StoredExport,
    run_id: str | None = None,
) -> DataFrame:
    """Build an export, replace the target table with it and return the stored rows."""
    with staging_scope(), bounded_tasks(
        model.claims, estimate_export_weight(Batch.of(request))
    ):
        return target.replace(export_rows(model, request), run_id)


def estimate_export_weight(requests: Batch[ExportRequest]) -> int:
    """Estimate the `bounded_tasks` weight from the total number of columns requested across the batch."""
    total_columns = sum(len(request.columns) for request in requests.by_id.values())
    return min(LIGHTEST + total_columns // COLUMNS_PER_WEIGHT, HEAVIEST)


def export_rows(model: Model, request: ExportRequest) -> DataFrame:
    """Build one export with `file_number`, `FILE_LABELS`, the requested columns, `bdx_key` and both `BILLING_SUMS`.

    Rows are deduplicated on these columns, and rows with a null period are dropped. The billing sums are computed per
    export key and repeated on each of its rows, so they must not be summed again.
    """
    (export_df,) = export_batch(model, Batch.of(request)).values()
    return export_df


def export_batch(model: Model, requests: Batch[ExportRequest]) -> dict[int, DataFrame]:
    """Return `export_rows` output by request ID. Scans claims once, or twice if any request has a severity filter."""
    # File numbers and billing depend on all rows of an export. Staging lets them read only the columns they need.
    staged_df = stage(
        _select_requested_columns(model, requests),
        partition_by=[REQUEST_ID] if len(requests) > 1 else [],
    )
    metrics_df = _compute_file_metrics(staged_df, model, requests)
    if len(requests) > 1:
        metrics_df = stage(metrics_df)

    def build_export(request_id: int, request: ExportRequest) -> DataFrame:
        in_request = col(REQUEST_ID) == request_id
        output_cols = *FILE_LABELS, *request.columns, "bdx_key"
        request_df = staged_df.where(in_request & isnotnull(PERIOD)).select(
            *output_cols, "export_key"
        )
        joined_df = join_distinct(
            request_df,
            metrics_df.where(in_request).drop(REQUEST_ID),
            {"file": file_key()},
            "export_key",
        )
        return joined_df.select("file_number", *output_cols, *BILLING_SUMS)

    return {
        request_id: build_export(request_id, request)
        for request_id, request in requests.by_id.items()
    }


def get_export_contracts(model: Model, requests: Batch[ExportRequest]) -> DataFrame:
    """Return the contract rows in scope for each export."""
    statuses = requests.map(lambda request: request.status)
    contracts = statuses.fan_out(
        model.contracts.where(isnotnull("umr_rc_sn") & isnotnull("umr_rc_cc_sn")),
        lambda status: matches_option("bdx_status", status),
    )
    contracts = filter_export_scope(
        contracts, model, requests.map(lambda request: request.effective_selection)
    )
    callers = requests.where(lambda request: request.enforce_access).map(
        lambda request: request.caller
    )
    return filter_visible_rows(contracts, "umr_rc_sn", model, callers, lead_rules=True)


def get_export_claims(model: Model, requests: Batch[ExportRequest]) -> DataFrame:
    """Return the selected claims rows with all their columns, once per matching export."""
    selections = requests.map(lambda request: request.effective_selection)
    dates = requests.map(lambda request: request.dates)
    claims = filter_claims_in_scope(
        model.claims, get_export_contracts(model, requests), dates
    )
    claims = filter_party_names(
        claims, model, selections, TPA, REPORTED_NAME_COLUMNS[TPA]
    )
    selected_df = filter_selected_underwriters(claims, model, selections)
    if rules := requests.where(lambda request: request.severity).map(
        lambda request: request.severity
    ):
        # A coverholder receives every row on its sections, but only rows reported in its name count towards severity.
        evaluated_df = filter_party_names(
            claims, model, selections, COVERHOLDER, REPORTED_NAME_COLUMNS[COVERHOLDER]
        )
        selected_df = filter_severity(selected_df, evaluated_df, model, rules)
    return selected_df


def get_labelled_claims(model: Model, requests: Batch[ExportRequest]) -> DataFrame:
    """Add `bdx_key`, `export_key` and `FILE_LABELS` to `get_export_claims`, repeating each row per destination file."""
    modes = requests.map(lambda request: request.mode)
    claims = with_label_names(get_export_claims(model, requests), model, modes)
    claims = with_export_paths(with_export_key(claims, modes), modes).withColumn(
        "bdx_key", contract_key()
    )
    underwriter_mode_requests = requests.where(
        lambda request: UNDERWRITER in request.mode.roles
    )
    selections = underwriter_mode_requests.map(
        lambda request: request.effective_selection
    )
    return filter_party_names(claims, model, selections, UNDERWRITER, "underwriter")


def _select_requested_columns(
    model: Model, requests: Batch[ExportRequest]
) -> DataFrame:
    """Select the required columns from `get_labelled_claims`, nulling out those a row's request didn't ask for."""
    requested_cols = [
        when(
            requests.where(lambda request: name in request.columns).owns_row(),
            col(name),
        ).alias(name)
        for name in select_export_columns(
            name for request in requests.settings for name in request.columns
        )
        if name not in (UMR, PERIOD)
    ]
    key_cols = REQUEST_ID, UMR, PERIOD, "bdx_key", "export_key"
    return get_labelled_claims(model, requests).select(
        *key_cols, *FILE_LABELS, *requested_cols
    )


def _compute_file_metrics(
    df: DataFrame, model: Model, requests: Batch[ExportRequest]
) -> DataFrame:
    """Compute the file number and billing sums for each `file` and `export_key`.

    The metrics are combined in a narrow DataFrame so the wide export rows need only one join.
    """
    modes = requests.map(lambda request: request.mode)
    files_df = number_file_keys(df.where(isnotnull(PERIOD)), requests)
    totals_df = billing_totals(
        df, model.billing, modes, get_anchor_months(files_df, requests)
    )
    metrics_df = join_skewed(files_df, totals_df, [REQUEST_ID, "export_key"], "left")
    sum_cols = (null_to_zero(name).alias(name) for name in BILLING_SUMS)
    return metrics_df.select(REQUEST_ID, "file", "export_key", "file_number", *sum_cols)
