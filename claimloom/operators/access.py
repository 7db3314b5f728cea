"""Row-level security and scoping: resolve callers and selections to sections, and sections to contract keys.

A link grants access to its section only to the linked party's *direct parent*, not to higher ancestors. A principal is
the combination of that parent's folded name and role.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, lit, size

from claimloom.arguments import Caller, Selection
from claimloom.functions.keys import SECTION_CODES, normalize_code, section_key
from claimloom.functions.logic import is_true
from claimloom.functions.text import fold, fold_value
from claimloom.model import Model
from claimloom.operators.batch import REQUEST_ID, Batch
from claimloom.operators.joins import join_lookup, union_all
from claimloom.operators.parties import (
    expand_party_aliases,
    match_caller_parties,
    match_selected_parents,
)
from claimloom.vocabulary import STORED_SECTION_KEY, TPA, UNDERWRITER


def filter_selected_umrs(df: DataFrame, selections: Batch[Selection]) -> DataFrame:
    """Filter links or contracts to each request's selected UMRs. Requests with no UMR filter are unaffected."""
    umr_requests = selections.where(lambda selection: selection.umrs is not None)
    return umr_requests.restrict_to_listed(df, fold("umr"), _selected_umrs)


def get_links_with_lead_flag(model: Model) -> DataFrame:
    """Return `Model.links` with `lead_backed`, true if the link's UMR, risk code and section have a lead underwriter."""
    join_keys = {
        "umr": col("umr"),
        **{code: normalize_code(code) for code in SECTION_CODES},
    }
    lead_sections = (
        model.party_contracts.where("is_lead")
        .select(*(value.alias(name) for name, value in join_keys.items()))
        .distinct()
        .withColumn("lead_backed", lit(True))
    )
    return join_lookup(model.links, lead_sections, join_keys, "left").withColumn(
        "lead_backed", is_true("lead_backed")
    )


def filter_granting_links(links: DataFrame) -> DataFrame:
    """Keep the links that grant access to a section and add the grantee as `principal`."""
    return links.dropna(subset=["parent_name", "section_key"]).withColumn(
        "principal", fold("parent_name")
    )


def get_grants(model: Model) -> DataFrame:
    """Return the distinct (party_role, principal, section_key) grants, without applying lead rules."""
    return (
        filter_granting_links(model.links)
        .select("party_role", "principal", "section_key")
        .distinct()
    )


def build_access_table(model: Model) -> DataFrame:
    """Return one row per grant with the flags used by lead rules: `has_lead`, `has_follow` and `lead_backed`."""
    return (
        filter_granting_links(get_links_with_lead_flag(model))
        .groupBy("party_role", "principal", "section_key")
        .agg(
            bool_or(is_true("is_lead")).alias("has_lead"),
            bool_or(is_true(~col("is_lead"))).alias("has_follow"),
            bool_or("lead_backed").alias("lead_backed"),
        )
    )


def passes_lead_rule(role: str, wants_lead: bool | None) -> Column:
    """Build a predicate limiting TPAs to lead-backed sections and underwriters to the requested lead or follow lines."""
    if role == TPA:
        return col("lead_backed")
    if role == UNDERWRITER and wants_lead is not None:
        return col("is_lead") == wants_lead
    return lit(True)


def get_principal_scope(
    model: Model, callers: Batch[Caller], lead_rules: bool
) -> DataFrame:
    """Return the links that grant section access to each request's caller."""
    if not lead_rules:
        return match_caller_parties(model.links, callers)
    links = (
        get_links_with_lead_flag(model)
        if callers.where(lambda caller: caller.role == TPA)
        else model.links
    )
    rules = callers.map(lambda caller: (caller.role, caller.wants_lead))
    return match_caller_parties(links, callers).where(
        rules.choose(lambda rule: passes_lead_rule(*rule))
    )


def filter_visible_rows(
    df: DataFrame,
    section_col: str,
    model: Model,
    callers: Batch[Caller],
    lead_rules: bool,
) -> DataFrame:
    """Filter each request's rows to the sections its caller is authorized to see."""
    restricted_callers = callers.where(lambda caller: caller.is_restricted)
    if not restricted_callers:
        return df
    return restricted_callers.restrict(
        df,
        get_principal_scope(model, restricted_callers, lead_rules),
        {"section_key": section_col},
    )


def filter_export_scope(
    contracts: DataFrame, model: Model, selections: Batch[Selection]
) -> DataFrame:
    """Filter each export's contracts to the sections linked to *any* of its selected parties.

    If a TPA is selected, links of every role must be lead-backed. Selected UMRs further filter the links. If no party
    is selected, the scope is the sections of the contracts with those UMRs.
    """
    scoped_requests = selections.where(
        lambda selection: selection.parties or selection.umrs is not None
    )
    if not scoped_requests:
        return contracts

    scopes = []
    if party_requests := scoped_requests.where(lambda selection: selection.parties):
        tpa_requests = party_requests.where(lambda selection: TPA in selection.parties)
        links = (
            get_links_with_lead_flag(model) if tpa_requests else model.links
        ).where("parent_is_group")
        selected_links = filter_selected_umrs(
            match_selected_parents(links, party_requests), party_requests
        )
        if tpa_requests:
            selected_links = selected_links.where(
                col("lead_backed") | ~tpa_requests.owns_row()
            )
        scopes.append(
            selected_links.select(REQUEST_ID, section_key("umr").alias("umr_rc_sn"))
        )
    if umr_requests := scoped_requests.where(lambda selection: not selection.parties):
        selected_contracts = umr_requests.fan_out_listed(
            model.contracts, fold("umr"), _selected_umrs
        )
        scopes.append(selected_contracts.select(REQUEST_ID, "umr_rc_sn"))
    return scoped_requests.restrict(
        contracts, union_all(scopes), {"umr_rc_sn": "umr_rc_sn"}
    )


def intersect_scopes(
    df: DataFrame, model: Model, selections: Batch[Selection]
) -> DataFrame:
    """Filter each request's rows to the stored section keys shared by *all* of its selected roles.

    A role whose selection matches no links is ignored, so it does not make the intersection empty.
    """
    party_requests = selections.where(lambda selection: selection.parties)
    if not party_requests:
        return df
    links = match_selected_parents(model.links, party_requests)
    linked_roles = links.select(REQUEST_ID, "party_role").distinct().collect()
    if not linked_roles:
        return df
    role_counts = Counter(request_id for request_id, _ in linked_roles)
    required_counts = Batch(
        role_counts,
        complete=selections.complete and len(role_counts) == len(selections),
    )
    sections = links.groupBy(REQUEST_ID, "section_key").agg(
        size(collect_set("party_role")).alias("roles")
    )
    shared_sections = sections.where(col("roles") == required_counts.as_column("int"))
    return required_counts.restrict(
        df, shared_sections, {"section_key": STORED_SECTION_KEY}
    )


def filter_selected_underwriters(
    df: DataFrame, model: Model, selections: Batch[Selection]
) -> DataFrame:
    """For requests that select underwriters, keep only claims on sections written under one of their aliases."""
    underwriter_requests = selections.where(
        lambda selection: UNDERWRITER in selection.parties
    )
    if not underwriter_requests:
        return df
    underwriter_links = model.links.where(col("party_role") == UNDERWRITER)
    aliases = expand_party_aliases(model, underwriter_requests, UNDERWRITER)
    matched_links = join_lookup(
        underwriter_links,
        aliases,
        {"alias": fold("party_name")},
        copies=len(underwriter_requests),
    )
    return underwriter_requests.restrict(
        df, matched_links, {"section_key": section_key()}
    )


def _selected_umrs(selection: Selection) -> set[str]:
    return set(map(fold_value, selection.umrs))
