"""Queries compared row for row with reference SQL run in DuckDB on the same tables."""

import os

import pytest

from tiematch.plans import claims, generated, instances, list_files, nested, scored
from tiematch.plans import reference_sql as R

from reference import canon, duck_rows

CASES = {
    "read_pref_lines": (list_files.read_pref_lines, R.READ_PREF_LINES_SQL),
    "quarantine_pref_lines": (list_files.quarantine_pref_lines, R.QUARANTINE_PREF_LINES_SQL),
    "empty_lists": (list_files.empty_lists, R.EMPTY_LISTS_SQL),
    "list_stats": (list_files.list_stats, R.LIST_STATS_SQL),
    "mutual_edges": (list_files.mutual_edges, R.MUTUAL_EDGES_SQL),
    "market_summary": (list_files.market_summary, R.MARKET_SUMMARY_SQL),
    "unknown_candidates": (list_files.unknown_candidates, R.UNKNOWN_CANDIDATES_SQL),
    "repeated_candidates": (list_files.repeated_candidates, R.REPEATED_CANDIDATES_SQL),
    "tier_size_histogram": (list_files.tier_size_histogram, R.TIER_SIZE_HISTOGRAM_SQL),
    "double_booked_acceptors": (claims.double_booked_acceptors, R.DOUBLE_BOOKED_ACCEPTORS_SQL),
    "render_matching_lines": (claims.render_matching_lines, R.RENDER_MATCHING_LINES_SQL),
    "claim_partner_ranks": (claims.claim_partner_ranks, R.CLAIM_PARTNER_RANKS_SQL),
    "invalid_pairs": (claims.invalid_pairs, R.INVALID_PAIRS_SQL),
    "blocking_pairs": (claims.blocking_pairs, R.BLOCKING_PAIRS_SQL),
    "audit_claimed_matchings": (claims.audit_claimed_matchings, R.AUDIT_CLAIMED_MATCHINGS_SQL),
    "rank_scores": (scored.rank_scores, R.RANK_SCORES_SQL),
    "scored_edges": (scored.scored_edges, R.SCORED_EDGES_SQL),
    "current_scores": (scored.current_scores, R.CURRENT_SCORES_SQL),
    "one_sided_entries": (scored.one_sided_entries, R.ONE_SIDED_ENTRIES_SQL),
    "mirror_lists": (scored.mirror_lists, R.MIRROR_LISTS_SQL),
    "list_length_histogram": (scored.list_length_histogram, R.LIST_LENGTH_HISTOGRAM_SQL),
    "acceptor_popularity": (scored.acceptor_popularity, R.ACCEPTOR_POPULARITY_SQL),
    "validate_gen_requests": (generated.validate_gen_requests, R.VALIDATE_GEN_REQUESTS_SQL),
    "conflicting_lists": (nested.conflicting_lists, R.CONFLICTING_LISTS_SQL),
    "instance_headers": (instances.instance_headers, R.INSTANCE_HEADERS_SQL),
}

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    d = os.path.join(data_root, folder)
    got = canon(fn(spark, d).collect())
    want = canon(duck_rows(d, sql))
    assert len(got) == len(want), (name, len(got), len(want))
    assert got == want, name
