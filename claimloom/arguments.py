"""Immutable arguments shared by the reports, validated on construction."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from claimloom.functions.severity import INCLUDED_LEVELS_BY_FLAGS
from claimloom.functions.text import fold_value
from claimloom.sources.catalogue import CATALOGUE
from claimloom.sources.tables import SCHEMAS
from claimloom.vocabulary import ADMIN, ROLES, STORED_CONTRACT_KEY, STORED_SECTION_KEY

# Maps each underwriter option to the `is_lead` value used to filter links. Any other option selects all links.
LINE_OPTIONS = {"lead": True, "follow": False}

# Columns that the contract browser returns and can sort by.
BROWSE_COLUMNS = (*SCHEMAS["contracts"], "reserve_status", "claim_status")

# Regex for one lowercase term of a comma-separated sort order: a column and an optional direction.
SORT_TERM = rf" *({'|'.join(BROWSE_COLUMNS)})(?: +(asc|desc))? *"


class InvalidArgument(ValueError):
    """Raised when a report is called with an invalid argument."""

    def __init__(self, argument: str, reason: str):
        super().__init__(f"{argument}: {reason}")
        self.argument = argument


def validate_choice(argument: str, value: object, choices: Iterable[str]) -> str:
    """Return the canonical spelling of the choice matching `value`, ignoring case and trailing spaces."""
    canonical_choices = {fold_value(choice): choice for choice in choices}
    if not isinstance(value, str) or fold_value(value) not in canonical_choices:
        raise InvalidArgument(argument, f"unknown value {value!r}")
    return canonical_choices[fold_value(value)]


def validate_tuple(argument: str, values: Iterable, item_type: type) -> tuple:
    """Validate item types and return a tuple. A bare string is rejected, as it would be split into characters."""
    items = (
        None
        if isinstance(values, str) or not isinstance(values, Iterable)
        else tuple(values)
    )
    if items is None or any(type(item) is not item_type for item in items):
        raise InvalidArgument(
            argument, f"expected a list of {item_type.__name__}, not {values!r}"
        )
    return items


def set_frozen_fields(instance: object, **fields: object) -> None:
    """Set validated field values on a frozen dataclass from its `__post_init__`."""
    for name, value in fields.items():
        object.__setattr__(instance, name, value)


@dataclass(frozen=True)
class Caller:
    """The requesting user: an unrestricted admin, or a role and the groups whose sections it can access."""

    role: str
    groups: Sequence[str] = ()
    uw_option: str | None = "Lead"

    def __post_init__(self) -> None:
        set_frozen_fields(
            self,
            role=validate_choice("role", self.role, (ADMIN, *ROLES)),
            groups=validate_tuple("groups", self.groups, str),
        )

    @property
    def is_restricted(self) -> bool:
        return self.role != ADMIN

    @property
    def wants_lead(self) -> bool | None:
        """True if an underwriter requests lead lines, False for follow lines, or None for all lines."""
        return (
            True
            if self.uw_option is None
            else LINE_OPTIONS.get(fold_value(self.uw_option))
        )


@dataclass(frozen=True)
class Selection:
    """The party groups and UMRs selected by the caller. None disables a filter; an empty list matches nothing."""

    tpas: Sequence[str] | None = None
    coverholders: Sequence[str] | None = None
    underwriters: Sequence[str] | None = None
    umrs: Sequence[str] | None = None

    def __post_init__(self) -> None:
        set_frozen_fields(
            self,
            **{
                name: validate_tuple(name, values, str)
                for name, values in vars(self).items()
                if values is not None
            },
        )

    @property
    def parties(self) -> dict[str, Sequence[str]]:
        """The selected group names by role, omitting roles with no selection."""
        role_selections = zip(ROLES, (self.tpas, self.coverholders, self.underwriters))
        return {role: names for role, names in role_selections if names is not None}

    def with_default(self, caller: Caller) -> "Selection":
        """Return a copy in which an unset filter for the caller's role defaults to the caller's own groups."""
        parties = {caller.role: caller.groups} | self.parties
        return Selection(*(parties.get(role) for role in ROLES), umrs=self.umrs)


@dataclass(frozen=True)
class Dates:
    """Date filters for claims rows. Only the first field that is set applies.

    A range is two dates in either order, both inclusive. An empty list of periods matches no rows.
    """

    modified_range: Sequence[date] | None = None
    period_range: Sequence[date] | None = None
    periods: Sequence[date] | None = None

    def __post_init__(self) -> None:
        filters = {
            name: validate_tuple(name, dates, date)
            for name, dates in vars(self).items()
            if dates is not None
        }
        for name, dates in filters.items():
            if name != "periods" and len(dates) != 2:
                raise InvalidArgument(name, "a range is exactly two dates")
        set_frozen_fields(
            self, **{name: tuple(sorted(dates)) for name, dates in filters.items()}
        )

    @property
    def deciding(self) -> tuple[str | None, Sequence[date]]:
        """The name and dates of the active filter, or `(None, ())` if no filter is set."""
        return next(
            ((name, dates) for name, dates in vars(self).items() if dates is not None),
            (None, ()),
        )


@dataclass(frozen=True)
class SeverityFilter:
    """Filters whole groups of claims rows by each group's highest integrity check severity.

    `group_by` lists catalogue columns or stored keys. Each flag is 0, 1 or None; see `INCLUDED_LEVELS_BY_FLAGS` for the
    levels that each combination includes.
    """

    group_by: Sequence[str]
    critical: int | None = None
    non_critical: int | None = None

    def __post_init__(self) -> None:
        allowed_columns = (*CATALOGUE, STORED_SECTION_KEY, STORED_CONTRACT_KEY)
        columns = tuple(
            validate_choice("group_by", name, allowed_columns)
            for name in validate_tuple("group_by", self.group_by, str)
        )
        if not columns:
            raise InvalidArgument("group_by", "name at least one column")
        if (self.critical, self.non_critical) not in INCLUDED_LEVELS_BY_FLAGS:
            raise InvalidArgument("flags", "give at least one flag, as 0 or 1")
        set_frozen_fields(self, group_by=columns)

    @property
    def kept_levels(self) -> tuple[int, ...]:
        return INCLUDED_LEVELS_BY_FLAGS[self.critical, self.non_critical]
