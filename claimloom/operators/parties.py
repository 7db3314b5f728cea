"""Resolve the parties for claims rows and the aliases for party groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from claimloom.arguments import Caller, Selection
from claimloom.functions.keys import name_key, section_key
from claimloom.functions.text import fold, fold_value
from claimloom.model import Model
from claimloom.operators.batch import REQUEST_ID, Batch
from claimloom.operators.joins import join_lookup
from claimloom.vocabulary import UNDERWRITER

# Placeholder for a missing or unnamed group.
MISSING_NAME = "Missing"


def match_selected_parents(
    parties: DataFrame, selections: Batch[Selection]
) -> DataFrame:
    """For each request, return the parties or links whose direct parent is selected for their role."""
    roles = sorted(
        {role for selection in selections.settings for role in selection.parties}
    )
    return selections.fan_out_listed(
        parties.where(col("party_role").isin(roles)), _parent_key(), _selected_parents
    )


def filter_selected_parents(
    parties: DataFrame, selections: Batch[Selection]
) -> DataFrame:
    """Filter each request's parties by selected direct parent. Roles without a selection are not filtered."""
    active_selections = selections.where(lambda selection: selection.parties)
    if not active_selections:
        return parties
    has_selection = active_selections.map(
        lambda selection: tuple(selection.parties)
    ).choose(lambda roles: col("party_role").isin(*roles))
    # Parties in roles without a selection get an empty key, which every request allows.
    key = when(has_selection, _parent_key()).otherwise("")
    return active_selections.restrict_to_listed(
        parties, key, lambda selection: {"", *_selected_parents(selection)}
    )


def match_caller_parties(parties: DataFrame, callers: Batch[Caller]) -> DataFrame:
    """For each request, return the parties or links that belong to its caller."""
    return match_selected_parents(parties, callers.map(Selection().with_default))


def expand_party_aliases(
    model: Model, selections: Batch[Selection], role: str
) -> DataFrame:
    """Return the normalized `alias` names of the groups that each request selects for `role`."""
    aliases = model.directory.where(
        (col("party_role") == role) & col("parent_is_group")
    )
    return match_selected_parents(aliases, selections).select(
        REQUEST_ID, fold("party_name").alias("alias")
    )


def filter_party_names(
    df: DataFrame, model: Model, selections: Batch[Selection], role: str, name_col: str
) -> DataFrame:
    """For requests that select groups for `role`, keep only rows where `name_col` is an alias of a selected group."""
    active_selections = selections.where(lambda selection: role in selection.parties)
    if not active_selections:
        return df
    return active_selections.restrict(
        df,
        expand_party_aliases(model, active_selections, role),
        {"alias": fold(name_col)},
    )


def party_lookup_key(role: str) -> Column:
    """Return the party join key for a claims row: section for underwriters, otherwise section and reported name."""
    return section_key() if role == UNDERWRITER else name_key(role)


def resolved_names(model: Model, role: str) -> DataFrame:
    """Return the sorted, distinct `names` for each `party_lookup_key` linked to an existing party.

    Underwriters use their own name. TPAs and coverholders use their parent's name, or their own if they are a group.
    """
    if role == UNDERWRITER:
        key_col, name = "section_key", col("party_name")
    else:
        group_name = when(isnull("parent_id"), col("party_name")).otherwise(
            col("parent_name")
        )
        key_col = "name_key"
        name = coalesce(group_name, lit(MISSING_NAME))
    links = model.links.where(
        (col("party_role") == role) & col("party_exists") & isnotnull(key_col)
    )
    # The set size is bounded by the party directory, regardless of link count. The struct preserves null names.
    names = sort_array(collect_set(struct(name.alias("name")))["name"])
    return links.groupBy(col(key_col).alias("party_lookup_key")).agg(
        names.alias("names")
    )


def with_party_names(
    df: DataFrame, model: Model, role: str, key_col: str | None = None
) -> DataFrame:
    """Add a `tpa`, `coverholder` or `underwriter` array column of resolved names, null for unmatched rows.

    Pass `key_col` for aggregated rows that have a precomputed `party_lookup_key` instead of its source columns.
    """
    names_df = resolved_names(model, role).withColumnRenamed("names", role.lower())
    return join_lookup(
        df, names_df, {"party_lookup_key": key_col or party_lookup_key(role)}, "left"
    )


def explode_party_names(
    df: DataFrame, model: Model, role: str, key_col: str | None = None
) -> DataFrame:
    """Apply `with_party_names` and explode to one row per name. Unmatched rows are kept with a null name."""
    return with_party_names(df, model, role, key_col).withColumn(
        role.lower(), explode_outer(role.lower())
    )


def get_representative_aliases(model: Model, callers: Batch[Caller]) -> DataFrame:
    """Return the minimum `party_name` among the linked aliases of each of a caller's groups."""
    caller_links = match_caller_parties(
        model.links.where(isnotnull("party_name")), callers
    )
    return caller_links.groupBy(REQUEST_ID, "party_role", "parent_name").agg(
        F.min("party_name").alias("party_name")
    )


def _parent_key() -> Column:
    return concat("party_role", lit(":"), fold("parent_name"))


def _selected_parents(selection: Selection) -> set[str]:
    return {
        f"{role}:{fold_value(name)}"
        for role, names in selection.parties.items()
        for name in names
    }
