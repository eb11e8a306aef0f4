"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant computes one query's result over tables registered as views under
their own names (``list_lines``, ``pref_scores``, ...). They restate the rules
independently of the Spark code and serve as its tests; they are not used to
compute anything in the library.
"""

# Parsed list lines: accepted lines and their entries, following the list-file rules.
_LIST_LINE_CTES = r"""
l AS (
  SELECT DISTINCT market_id, side, line_no, line FROM list_lines
  WHERE NOT regexp_full_match(line, '[ \t\r\n]*')
),
p AS (
  SELECT market_id, side, line_no, line, string_split(line, ':') AS parts FROM l
),
j0 AS (
  SELECT market_id, side, line_no, line, len(parts) - 1 AS n_colon,
         CASE WHEN len(parts) = 2 AND regexp_full_match(parts[1], '[ \t\r\n]*[0-9]+[ \t\r\n]*')
              THEN TRY_CAST(trim(parts[1], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS owner_raw,
         CASE WHEN len(parts) = 2
              THEN list_filter(regexp_split_to_array(parts[2], '[ \t\r\n]+'), lambda x: x <> '') END AS toks
  FROM p
),
j1 AS (
  SELECT *, CASE WHEN owner_raw >= 1 THEN owner_raw END AS owner_id,
         coalesce(list_bool_and(list_transform(toks, lambda x:
             regexp_full_match(x, '[+-]?[0-9]+') AND coalesce(TRY_CAST(ltrim(x, '+-') AS BIGINT) >= 1, false))), true) AS toks_ok
  FROM j0
),
j2 AS (
  SELECT *, CASE WHEN n_colon <> 1 THEN 'colon'
                 WHEN owner_id IS NULL THEN 'owner'
                 WHEN NOT toks_ok THEN 'token'
                 WHEN len(toks) > 0 AND starts_with(toks[1], '-') THEN 'leading_tie' END AS shape
  FROM j1
),
judged AS (
  SELECT market_id, side, line_no, line, owner_id, toks,
         coalesce(shape, CASE WHEN min(CASE WHEN shape IS NULL THEN line_no END) OVER w
                                 <> max(CASE WHEN shape IS NULL THEN line_no END) OVER w
                              THEN 'repeated_owner' END) AS reason
  FROM j2
  WINDOW w AS (PARTITION BY market_id, side, owner_id)
),
acc AS (SELECT market_id, side, owner_id, toks FROM judged WHERE reason IS NULL),
tk AS (
  SELECT market_id, side, owner_id, unnest(toks) AS tok, generate_subscripts(toks, 1) AS idx FROM acc
),
tk2 AS (
  SELECT market_id, side, owner_id, idx, TRY_CAST(ltrim(tok, '+-') AS BIGINT) AS candidate_id,
         sum(CASE WHEN starts_with(tok, '-') THEN 0 ELSE 1 END)
           OVER (PARTITION BY market_id, side, owner_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rank
  FROM tk
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY market_id, side, owner_id, candidate_id ORDER BY idx) AS k FROM tk2
  ) WHERE k = 1
),
parsed AS (
  SELECT market_id, side, owner_id, candidate_id, CAST(rank AS BIGINT) AS rank,
         CAST(row_number() OVER (PARTITION BY market_id, side, owner_id ORDER BY idx) AS BIGINT) AS pos
  FROM kept
  UNION ALL
  SELECT market_id, side, owner_id, NULL, NULL, NULL FROM acc WHERE len(toks) = 0
)"""

READ_PREF_LINES_SQL = f"WITH {_LIST_LINE_CTES} SELECT * FROM parsed"

QUARANTINE_PREF_LINES_SQL = f"""WITH {_LIST_LINE_CTES}
SELECT market_id, side, line_no, line, reason FROM judged WHERE reason IS NOT NULL"""

EMPTY_LISTS_SQL = f"""WITH {_LIST_LINE_CTES}
SELECT market_id, side, owner_id FROM parsed GROUP BY ALL HAVING count(candidate_id) = 0"""

LIST_STATS_SQL = f"""WITH {_LIST_LINE_CTES},
o AS (SELECT market_id, side, owner_id, count(candidate_id) AS n, count(candidate_id) - count(DISTINCT rank) AS t
      FROM parsed GROUP BY ALL)
SELECT market_id, side, count(*) AS owners, CAST(sum(n) AS BIGINT) AS entries, avg(n) AS mean_length,
       avg(t) AS mean_ties, CAST(max(n) AS BIGINT) AS max_length
FROM o GROUP BY ALL"""

_LIST_EDGES_CTE = """
edges AS (
  SELECT m.market_id, m.owner_id AS proposer_id, m.candidate_id AS acceptor_id,
         m.rank AS p_rank, m.pos AS p_pos, w.rank AS a_rank, w.pos AS a_pos
  FROM parsed m JOIN parsed w
    ON m.market_id = w.market_id AND m.side = 'men' AND w.side = 'women'
   AND m.candidate_id = w.owner_id AND w.candidate_id = m.owner_id
)"""

MUTUAL_EDGES_SQL = f"WITH {_LIST_LINE_CTES}, {_LIST_EDGES_CTE} SELECT * FROM edges"

MARKET_SUMMARY_SQL = f"""WITH {_LIST_LINE_CTES}, {_LIST_EDGES_CTE},
o AS (SELECT market_id, side, owner_id, count(candidate_id) AS n FROM parsed GROUP BY ALL),
s AS (SELECT market_id, count(*) FILTER (WHERE side = 'men') AS proposers,
             count(*) FILTER (WHERE side = 'women') AS acceptors, sum(n) AS entries,
             count(*) FILTER (WHERE n = 0) AS empty_lists FROM o GROUP BY ALL),
e AS (SELECT market_id, count(*) AS edges FROM edges GROUP BY ALL),
q AS (SELECT market_id, count(*) AS rejected FROM judged WHERE reason IS NOT NULL GROUP BY ALL),
mk AS (SELECT DISTINCT market_id FROM list_lines)
SELECT mk.market_id,
       CAST(coalesce(proposers, 0) AS BIGINT) AS proposers, CAST(coalesce(acceptors, 0) AS BIGINT) AS acceptors,
       CAST(coalesce(entries, 0) AS BIGINT) AS entries, CAST(coalesce(edges, 0) AS BIGINT) AS edges,
       CAST(coalesce(entries, 0) - 2 * coalesce(edges, 0) AS BIGINT) AS one_sided,
       CAST(coalesce(empty_lists, 0) AS BIGINT) AS empty_lists, CAST(coalesce(rejected, 0) AS BIGINT) AS rejected_lines
FROM mk LEFT JOIN s USING (market_id) LEFT JOIN e USING (market_id) LEFT JOIN q USING (market_id)"""

UNKNOWN_CANDIDATES_SQL = f"""WITH {_LIST_LINE_CTES}
SELECT a.market_id, a.side, a.candidate_id, count(DISTINCT a.owner_id) AS named_by, min(a.rank) AS best_rank
FROM parsed a
WHERE a.candidate_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM parsed b WHERE b.market_id = a.market_id AND b.owner_id = a.candidate_id
    AND b.side = CASE WHEN a.side = 'men' THEN 'women' ELSE 'men' END)
GROUP BY ALL"""

REPEATED_CANDIDATES_SQL = f"""WITH {_LIST_LINE_CTES}
SELECT market_id, side, owner_id, candidate_id, count(*) AS occurrences, arg_min(rank, idx) AS kept_rank
FROM tk2 GROUP BY ALL HAVING count(*) >= 2"""

TIER_SIZE_HISTOGRAM_SQL = f"""WITH {_LIST_LINE_CTES},
t AS (SELECT market_id, side, owner_id, rank, count(*) AS tier_size FROM parsed
      WHERE candidate_id IS NOT NULL GROUP BY ALL)
SELECT market_id, side, tier_size, count(*) AS tiers, count(DISTINCT owner_id) AS owners FROM t GROUP BY ALL"""

_CLAIM_CTES = """
pv AS (SELECT DISTINCT claim_id, market_id, proposer_id, acceptor_id FROM claimed_pairs WHERE view = 'proposer'),
pp AS (SELECT * FROM pv WHERE acceptor_id IS NOT NULL)"""

RENDER_MATCHING_LINES_SQL = f"""WITH {_CLAIM_CTES}
SELECT DISTINCT claim_id, '(' || proposer_id || ',' || acceptor_id || ')' AS line FROM pp"""

CLAIM_PARTNER_RANKS_SQL = f"""WITH {_LIST_LINE_CTES}, {_CLAIM_CTES}
SELECT pp.claim_id, pp.market_id, pp.proposer_id, pp.acceptor_id, m.rank AS p_rank, w.rank AS a_rank
FROM pp
LEFT JOIN parsed m ON m.side = 'men' AND m.market_id = pp.market_id AND m.owner_id = pp.proposer_id AND m.candidate_id = pp.acceptor_id
LEFT JOIN parsed w ON w.side = 'women' AND w.market_id = pp.market_id AND w.owner_id = pp.acceptor_id AND w.candidate_id = pp.proposer_id"""

# A claim is judged in one market, that of its earliest row.
_ONE_MARKET_CTE = """
claim_rows AS (SELECT claim_id, view, proposer_id, acceptor_id,
  first_value(market_id) OVER (PARTITION BY claim_id ORDER BY submitted_at, market_id) AS market_id FROM claimed_pairs)"""

DOUBLE_BOOKED_ACCEPTORS_SQL = f"""WITH {_ONE_MARKET_CTE}
SELECT claim_id, market_id, acceptor_id, count(*) AS proposers, list_sort(list(proposer_id)) AS proposer_ids
FROM (SELECT DISTINCT claim_id, market_id, proposer_id, acceptor_id FROM claim_rows
      WHERE view = 'proposer' AND acceptor_id IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 2"""
_AUDIT_CTES = f"{_ONE_MARKET_CTE}, {_CLAIM_CTES.replace('claimed_pairs', 'claim_rows')}"

_INVALID_CTE = """
av AS (SELECT DISTINCT claim_id, market_id, proposer_id, acceptor_id FROM claim_rows
       WHERE view = 'acceptor' AND acceptor_id IS NOT NULL),
inv AS (
  SELECT claim_id, market_id, proposer_id, acceptor_id, 'proposer_unlisted' AS reason FROM pp
  WHERE NOT EXISTS (SELECT 1 FROM parsed m WHERE m.side = 'men' AND m.market_id = pp.market_id
                    AND m.owner_id = pp.proposer_id AND m.candidate_id = pp.acceptor_id)
  UNION ALL
  SELECT claim_id, market_id, proposer_id, acceptor_id, 'acceptor_unlisted' FROM pp
  WHERE NOT EXISTS (SELECT 1 FROM parsed w WHERE w.side = 'women' AND w.market_id = pp.market_id
                    AND w.owner_id = pp.acceptor_id AND w.candidate_id = pp.proposer_id)
  UNION ALL
  SELECT claim_id, market_id, proposer_id, acceptor_id, 'double_booked' FROM (
    SELECT *, count(*) OVER (PARTITION BY claim_id, market_id, acceptor_id) AS na,
              count(*) OVER (PARTITION BY claim_id, market_id, proposer_id) AS np FROM pp) WHERE na > 1 OR np > 1
  UNION ALL
  SELECT claim_id, market_id, proposer_id, acceptor_id, 'proposer_view_only' FROM (SELECT * FROM pp EXCEPT SELECT * FROM av)
  UNION ALL
  SELECT claim_id, market_id, proposer_id, acceptor_id, 'acceptor_view_only' FROM (SELECT * FROM av EXCEPT SELECT * FROM pp)
)"""

INVALID_PAIRS_SQL = f"WITH {_LIST_LINE_CTES}, {_AUDIT_CTES}, {_INVALID_CTE} SELECT * FROM inv"

_BLOCKING_CTE = """
ph AS (SELECT pp.claim_id, pp.proposer_id, min(m.rank) AS p_held FROM pp JOIN parsed m
       ON m.side = 'men' AND m.market_id = pp.market_id AND m.owner_id = pp.proposer_id AND m.candidate_id = pp.acceptor_id
       GROUP BY ALL),
ah AS (SELECT pp.claim_id, pp.acceptor_id, min(w.rank) AS a_held FROM pp JOIN parsed w
       ON w.side = 'women' AND w.market_id = pp.market_id AND w.owner_id = pp.acceptor_id AND w.candidate_id = pp.proposer_id
       GROUP BY ALL),
claims AS (SELECT DISTINCT claim_id, market_id FROM pv),
blk AS (
  SELECT c.claim_id, e.market_id, e.proposer_id, e.acceptor_id, e.p_rank, e.a_rank
  FROM edges e JOIN claims c ON c.market_id = e.market_id
  LEFT JOIN ph ON ph.claim_id = c.claim_id AND ph.proposer_id = e.proposer_id
  LEFT JOIN ah ON ah.claim_id = c.claim_id AND ah.acceptor_id = e.acceptor_id
  WHERE (ph.p_held IS NULL OR e.p_rank < ph.p_held) AND (ah.a_held IS NULL OR e.a_rank < ah.a_held)
    AND NOT EXISTS (SELECT 1 FROM pp WHERE pp.claim_id = c.claim_id AND pp.proposer_id = e.proposer_id
                    AND pp.acceptor_id = e.acceptor_id)
)"""

BLOCKING_PAIRS_SQL = f"WITH {_LIST_LINE_CTES}, {_LIST_EDGES_CTE}, {_AUDIT_CTES}, {_BLOCKING_CTE} SELECT * FROM blk"

AUDIT_CLAIMED_MATCHINGS_SQL = f"""WITH {_LIST_LINE_CTES}, {_LIST_EDGES_CTE}, {_AUDIT_CTES}, {_INVALID_CTE}, {_BLOCKING_CTE},
allc AS (SELECT DISTINCT claim_id, market_id FROM claim_rows),
np AS (SELECT claim_id, count(*) AS n FROM pp GROUP BY ALL),
ni AS (SELECT claim_id, count(*) AS n FROM inv GROUP BY ALL),
nb AS (SELECT claim_id, count(*) AS n FROM blk GROUP BY ALL)
SELECT allc.claim_id, allc.market_id, CAST(coalesce(np.n, 0) AS BIGINT) AS pairs,
       CAST(coalesce(ni.n, 0) AS BIGINT) AS invalid,
       CASE WHEN coalesce(ni.n, 0) = 0 THEN CAST(coalesce(nb.n, 0) AS BIGINT) END AS blocking,
       coalesce(ni.n, 0) = 0 AS valid,
       CASE WHEN coalesce(ni.n, 0) = 0 THEN coalesce(nb.n, 0) = 0 END AS stable,
       coalesce(ni.n, 0) = 0 AND coalesce(nb.n, 0) = 0 AS verdict
FROM allc LEFT JOIN np USING (claim_id) LEFT JOIN ni USING (claim_id) LEFT JOIN nb USING (claim_id)"""

# Scored preferences: latest score per entry, ranked per owner.
_SCORED_CTES = """
u AS (SELECT market_id, side, owner_id, candidate_id, score, recorded_at FROM pref_scores
      WHERE candidate_id IS NOT NULL AND score IS NOT NULL),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY market_id, side, owner_id, candidate_id
                                                    ORDER BY recorded_at DESC, score DESC) AS rn FROM u) WHERE rn = 1),
roster AS (SELECT DISTINCT market_id, side, owner_id FROM pref_scores),
ranked AS (
  SELECT market_id, side, owner_id, candidate_id, score,
         CAST(dense_rank() OVER (PARTITION BY market_id, side, owner_id ORDER BY score DESC) AS BIGINT) AS rank,
         CAST(row_number() OVER (PARTITION BY market_id, side, owner_id ORDER BY score DESC, candidate_id) AS BIGINT) AS pos
  FROM cur
  UNION ALL
  SELECT r.market_id, r.side, r.owner_id, NULL, NULL, NULL, NULL FROM roster r
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.market_id = r.market_id AND c.side = r.side AND c.owner_id = r.owner_id)
),
sedges AS (
  SELECT p.market_id, p.owner_id AS proposer_id, p.candidate_id AS acceptor_id,
         p.rank AS p_rank, p.pos AS p_pos, a.rank AS a_rank, a.pos AS a_pos
  FROM ranked p JOIN ranked a ON p.market_id = a.market_id AND p.side = 'proposer' AND a.side = 'acceptor'
   AND p.candidate_id = a.owner_id AND a.candidate_id = p.owner_id
)"""

RANK_SCORES_SQL = f"WITH {_SCORED_CTES} SELECT * FROM ranked"

SCORED_EDGES_SQL = f"WITH {_SCORED_CTES} SELECT * FROM sedges"

CURRENT_SCORES_SQL = """
WITH u AS (SELECT market_id, side, owner_id, candidate_id, score, recorded_at FROM pref_scores
           WHERE candidate_id IS NOT NULL AND score IS NOT NULL)
SELECT market_id, side, owner_id, candidate_id,
       arg_max(score, (recorded_at, score)) AS score, max(recorded_at) AS recorded_at,
       count(DISTINCT (score, recorded_at)) AS versions
FROM u GROUP BY ALL"""

ONE_SIDED_ENTRIES_SQL = f"""WITH {_SCORED_CTES}
SELECT a.market_id, a.side, a.owner_id, a.candidate_id, a.rank,
       EXISTS (SELECT 1 FROM roster r WHERE r.market_id = a.market_id AND r.owner_id = a.candidate_id
               AND r.side <> a.side) AS known
FROM ranked a
WHERE a.candidate_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ranked b WHERE b.market_id = a.market_id AND b.side <> a.side
    AND b.owner_id = a.candidate_id AND b.candidate_id = a.owner_id)"""

MIRROR_LISTS_SQL = f"""WITH {_SCORED_CTES}
SELECT market_id, candidate_id AS owner_id, owner_id AS candidate_id, rank AS given_rank,
       CAST(dense_rank() OVER (PARTITION BY market_id, candidate_id ORDER BY rank) AS BIGINT) AS rank,
       CAST(row_number() OVER (PARTITION BY market_id, candidate_id ORDER BY rank, owner_id) AS BIGINT) AS pos
FROM ranked WHERE side = 'proposer' AND candidate_id IS NOT NULL"""

LIST_LENGTH_HISTOGRAM_SQL = f"""WITH {_SCORED_CTES},
o AS (SELECT market_id, side, owner_id, count(candidate_id) AS length FROM ranked GROUP BY ALL)
SELECT market_id, side, length, count(*) AS owners FROM o GROUP BY ALL"""

ACCEPTOR_POPULARITY_SQL = f"""WITH {_SCORED_CTES},
c AS (SELECT market_id, candidate_id AS acceptor_id, count(DISTINCT owner_id) AS proposers,
             count(DISTINCT owner_id) FILTER (WHERE rank = 1) AS first_choices
      FROM ranked WHERE side = 'proposer' AND candidate_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY market_id ORDER BY proposers DESC, acceptor_id) AS BIGINT) AS popularity_rank FROM c)
SELECT market_id, popularity_rank, acceptor_id, proposers, first_choices FROM r WHERE popularity_rank <= 10"""

VALIDATE_GEN_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, n, pi, pt, seed, non_empty FROM gen_requests),
j AS (SELECT *, CASE WHEN n < 1 THEN 'n'
                     WHEN isnan(pi) OR pi < 0 OR pi > 1 THEN 'pi'
                     WHEN pt IS NOT NULL AND (isnan(pt) OR pt < 0 OR pt > 1) THEN 'pt' END AS reason FROM r)
SELECT request_id, reason IS NULL AS accepted, reason, CAST(coalesce(pt, 0.2) AS DOUBLE) AS eff_pt,
       coalesce(non_empty, false) AS eff_non_empty, seed IS NOT NULL AS has_seed,
       CASE WHEN reason IS NULL THEN n * n * (1 - pi) END AS expected_entries
FROM j"""

CONFLICTING_LISTS_SQL = """
SELECT market_id, side, owner_id, count(DISTINCT prefs) AS versions, count(*) AS rows
FROM pref_lists WHERE prefs IS NOT NULL GROUP BY ALL HAVING count(DISTINCT prefs) >= 2"""

INSTANCE_HEADERS_SQL = r"""
WITH f AS (
  SELECT path, list_filter(list_transform(string_split(content, chr(10)), lambda x:
           regexp_replace(regexp_replace(x, '\r$', ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), lambda x: x <> '') AS lines
  FROM instance_files
),
h AS (
  SELECT path, lines, list_filter(regexp_split_to_array(lines[1], '[ \t\r\n]+'), lambda x: x <> '') AS ht FROM f
),
j AS (
  SELECT path AS instance_id,
         CASE WHEN regexp_full_match(ht[1], '[0-9]+') AND TRY_CAST(ht[1] AS BIGINT) >= 1 THEN TRY_CAST(ht[1] AS BIGINT) END AS n,
         CASE WHEN regexp_full_match(ht[2], '[0-9]+') THEN TRY_CAST(ht[2] AS BIGINT) END AS pi_pct,
         CASE WHEN regexp_full_match(ht[3], '[0-9]+') THEN TRY_CAST(ht[3] AS BIGINT) END AS pt_pct,
         CAST(greatest(len(lines) - 1, 0) AS BIGINT) AS body_lines,
         coalesce(list_bool_and(list_transform(lines[2:], lambda x:
            coalesce(list_bool_and(list_transform(list_filter(regexp_split_to_array(x, '[ \t\r\n]+'), lambda y: y <> ''), lambda y:
               regexp_full_match(y, '[+-]?[0-9]+') AND coalesce(TRY_CAST(ltrim(y, '+-') AS BIGINT) >= 1, false))), true)
            AND NOT starts_with(list_filter(regexp_split_to_array(x, '[ \t\r\n]+'), lambda y: y <> '')[1], '-'))), true) AS lines_ok
  FROM h
)
SELECT instance_id, n, pi_pct, pt_pct, body_lines,
       n IS NOT NULL AND body_lines = 2 * n AND lines_ok AS valid,
       CASE WHEN n IS NULL THEN 'header' WHEN body_lines <> 2 * n THEN 'line_count'
            WHEN NOT lines_ok THEN 'bad_line' END AS reason
FROM j"""
