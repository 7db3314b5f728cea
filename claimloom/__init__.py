"""Claims reporting on Spark: exports, cascading filters and a contract browser over monthly claim listings."""

from claimloom.arguments import (
    Caller,
    Dates,
    InvalidArgument,
    Selection,
    SeverityFilter,
)
from claimloom.model import Model, load_model, model_from_sources
from claimloom.modes import ExportMode
from claimloom.plans.export import ExportRequest, export_rows, run_export
from claimloom.plans.refresh import refresh_export
from claimloom.session import build_session
from claimloom.sources.delivery import read_export_files, write_export_files
from claimloom.sources.export_store import StoredExport
from claimloom.sources.published import output_folder
from claimloom.sources.scratch import staging_scope

__all__ = [
    "Caller",
    "Dates",
    "ExportMode",
    "ExportRequest",
    "InvalidArgument",
    "Model",
    "Selection",
    "SeverityFilter",
    "StoredExport",
    "build_session",
    "export_rows",
    "load_model",
    "model_from_sources",
    "output_folder",
    "read_export_files",
    "refresh_export",
    "run_export",
    "staging_scope",
    "write_export_files",
]
