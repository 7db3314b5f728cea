SELECT
    id, bdx_key,
    umr || '_' || rc || '_' || cc || '_' || sn AS umr_rc_cc_sn,
    section_key AS umr_rc_sn,
    umr || '_' || rc || '_' || cc AS umr_rc_cc,
    umr || '_' || cc AS umr_cc,
    umr || '_' || rc AS umr_rc,
    sn, cc
FROM keyed_claims
