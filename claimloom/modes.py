"""Export modes: how an export's rows are partitioned into folders and files."""

from dataclasses import dataclass
from typing import NamedTuple

from claimloom.arguments import validate_choice, set_frozen_fields
from claimloom.functions.keys import KEY_CODES
from claimloom.sources.catalogue import EXPORTABLE_COLUMNS
from claimloom.vocabulary import BROKER, COVERHOLDER, ROLES, TPA, UMR, UNDERWRITER


class KeyParts(NamedTuple):
    """The components of a file's partition key: a subject (the UMR, a party role or empty) and optional codes."""

    subject: str
    codes: tuple[str, ...] = ()


CONTRACT_MODE = (
    "umr-risk_code-lloyds_cat_code-section_no-settlement_currency-year_of_account"
)

# Maps each `export_by` name to its file partition key.
NAMED_MODES = {
    CONTRACT_MODE: KeyParts(UMR, KEY_CODES["bdx_key"]),
    "umr-risk_code-lloyds_cat_code-section_no": KeyParts(
        UMR, KEY_CODES["umr_rc_cc_sn"]
    ),
    "umr-risk_code-lloyds_cat_code": KeyParts(UMR, KEY_CODES["umr_rc_cc"]),
    "umr-lloyds_cat_code": KeyParts(UMR, KEY_CODES["umr_cc"]),
    "umr-risk_code": KeyParts(UMR, KEY_CODES["umr_rc"]),
    "umr": KeyParts(UMR),
    "section_no": KeyParts("", ("section_no",)),
    "lloyds_cat_code": KeyParts("", ("lloyds_cat_code",)),
    "tpa": KeyParts(TPA),
    "coverholder": KeyParts(COVERHOLDER),
    "underwriter": KeyParts(UNDERWRITER),
}

FOLDER_OPTIONS = ("", COVERHOLDER, UNDERWRITER, BROKER)
NAMED_MODE_FOLDER_OPTIONS = (*FOLDER_OPTIONS, TPA)


@dataclass(frozen=True)
class ExportMode:
    """An export layout: `export_by` selects the file partition key and `folder` the party role to group files by.

    If `export_by` is set, `folder` can also be any exportable column.
    Otherwise files are partitioned by the folder's party too. If neither is set, there is one file per period.
    """

    export_by: str = ""
    folder: str = ""

    def __post_init__(self) -> None:
        export_by = validate_choice("export_by", self.export_by, ("", *NAMED_MODES))
        folder = validate_choice(
            "folder",
            self.folder,
            (
                (*NAMED_MODE_FOLDER_OPTIONS, *EXPORTABLE_COLUMNS)
                if export_by
                else FOLDER_OPTIONS
            ),
        )
        set_frozen_fields(self, export_by=export_by, folder=folder)

    @property
    def key(self) -> KeyParts:
        """The parts of the export key."""
        return NAMED_MODES.get(self.export_by, KeyParts(self.folder))

    @property
    def has_coverholder_prefix(self) -> bool:
        """Whether file names start with the coverholder."""
        return self.key.subject == UMR

    @property
    def roles(self) -> set[str]:
        """The roles whose resolved names appear in this mode's keys, folders or file names."""
        prefix = COVERHOLDER if self.has_coverholder_prefix else ""
        return {prefix, self.key.subject, self.folder} & set(ROLES)

    @property
    def billing_rule(self) -> str:
        """The named mode whose billing matching rule applies to this mode."""
        return self.export_by or CONTRACT_MODE


STANDARD_MODES = (
    *map(ExportMode, NAMED_MODES),
    *(ExportMode(folder=folder) for folder in FOLDER_OPTIONS),
)
