"""Shared fragments of the reference SQL that states, independently of the
Spark code, what the jobs return. The SQL is written for DuckDB over views
named after the input tables (loan_book, score_log, applications,
scorecard_bins, scorecard_terms, grade_edges, hard_rules); tests compare each
job with its statement.
"""

# Month abbreviations of the export's 'Mon-YYYY' dates, in calendar order.
_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
_WS = r"[ \t\n\x0B\f\r]"


def month_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{{4}}') "
            f"THEN make_date(CAST(substr({x}, 5, 4) AS INTEGER), "
            f"CAST(list_position({_MONTHS}, substr({x}, 1, 3)) AS INTEGER), 1) END")


def percent_sql(x: str) -> str:
    t = f"regexp_replace(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g'), '%$', '')"
    return rf"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\.[0-9]+)?') THEN CAST({t} AS DOUBLE) END"


def term_sql(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '[0-9]+', 0), '') AS INTEGER)"


FEATURES_SQL = ("loan_amnt, emp_title, emp_length, home_ownership, annual_inc, verification_status, "
                "purpose, dti, delinq_2yrs, fico_range_low, fico_range_high, inq_last_6mths, open_acc, "
                "pub_rec, revol_bal, revol_util_pct AS revol_util, total_acc, addr_state")

# One row per loan, typed fields added; then cohort, labelled cohort and sample.
LOANS_CTE = f"""
loans AS (SELECT DISTINCT * FROM loan_book WHERE regexp_full_match(id, '[0-9]+')),
norm0 AS (
  SELECT *, {month_sql('issue_d')} AS issue_month, {month_sql('last_pymnt_d')} AS last_pymnt_month,
         {term_sql('term')} AS term_months, {percent_sql('int_rate')} AS int_rate_pct,
         {percent_sql('revol_util')} AS revol_util_pct
  FROM loans),
norm AS (SELECT *, CAST(year(issue_month) AS INTEGER) AS vintage FROM norm0),
cohort AS (SELECT * FROM norm WHERE vintage BETWEEN 2012 AND 2015 AND term_months = 36),
lab AS (
  SELECT *, CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1
                 WHEN loan_status = 'Fully Paid' THEN 0 END AS bad_flag,
         CASE WHEN vintage IN (2012, 2013) THEN 'train' WHEN vintage = 2014 THEN 'valid'
              WHEN vintage = 2015 THEN 'oot' END AS split
  FROM cohort WHERE loan_status IN ('Charged Off', 'Default', 'Fully Paid')),
sample AS (SELECT id, vintage, split, bad_flag, {FEATURES_SQL} FROM lab),
train AS (SELECT * FROM sample WHERE split = 'train')"""

# pd_to_score's points of a PD column.
def points_sql(pd: str) -> str:
    p = f"(CASE WHEN {pd} < 1e-9 THEN 1e-9 WHEN {pd} > 1 - 1e-9 THEN 1 - 1e-9 ELSE {pd} END)"
    return f"(600 - (20 / ln(2)) * ln(50) - (20 / ln(2)) * ln({p} / (1 - {p})))"


# Latest event with a PD per (applicant, model), then the scored frame.
SCORED_CTE = f"""
ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY applicant_id, model_type
                                 ORDER BY scored_at DESC, log_id DESC) AS rn
    FROM score_log WHERE pd IS NOT NULL) WHERE rn = 1),
edges AS (SELECT model_type, edges, len(edges) AS k FROM grade_edges),
scored0 AS (
  SELECT ev.applicant_id, lab.vintage, ev.model_type, {points_sql('ev.pd')} AS score, ev.pd,
         lab.bad_flag, lab.int_rate_pct AS int_rate, lab.recoveries, lab.total_pymnt
  FROM ev JOIN lab ON ev.applicant_id = lab.id WHERE lab.vintage IN (2014, 2015)),
scored AS (
  SELECT s.applicant_id, s.vintage, s.model_type, s.score, s.pd,
         CAST(e.k - 1 - len(list_filter(e.edges[2:e.k - 1], lambda x: x < s.score)) AS INTEGER) AS grade,
         s.bad_flag, s.int_rate, s.recoveries, s.total_pymnt,
         CASE WHEN s.vintage = 2014 THEN 'valid' ELSE 'oot' END AS split
  FROM scored0 s LEFT JOIN edges e ON s.model_type = e.model_type)"""


def psi_sql(expected: str, actual: str, keys, actual_keys) -> str:
    """CTEs ending in `pfin` (actual keys, psi, band, n_bins, n_actual) of the PSI of
    `expected` (keys, x) against `actual` (actual keys, x), 10 buckets."""
    g, a = list(keys), list(actual_keys)
    G, A = ", ".join(g), ", ".join(a)

    def on(left, right, cols):
        return " AND ".join(f"{left}.{c} = {right}.{c}" for c in cols)

    def probs(m):
        return ", ".join(f"CAST({i} AS DOUBLE) / {m}" for i in range(m + 1))

    edges = ", ".join(f"list_sort(list_distinct(quantile_cont(x, [{probs(m)}]))) AS e{m}" for m in range(10, 1, -1))
    pick = ", ".join(f"CASE WHEN len(e{m}) >= 3 THEN e{m}[2:len(e{m}) - 1] END" for m in range(10, 1, -1))
    return f"""pe AS (SELECT {G}, x FROM ({expected}) WHERE x IS NOT NULL),
pstat AS (SELECT {G}, count(DISTINCT x) AS nd, count(*) AS ne, list_sort(list(DISTINCT x)) AS vals, {edges}
          FROM pe GROUP BY {G}),
pcut AS (SELECT {G}, ne, CASE WHEN nd <= 1 THEN NULL WHEN nd <= 10 THEN vals[1:nd - 1]
                         ELSE COALESCE({pick}) END AS cuts FROM pstat),
pa AS (SELECT {A}, x FROM ({actual})),
pag AS (SELECT {A}, count(x) AS na FROM pa GROUP BY {A}),
pec AS (SELECT {", ".join(f"e.{k}" for k in g)}, len(list_filter(c.cuts, lambda q: q < e.x)) AS bin, count(*) AS ce
        FROM pe e JOIN pcut c ON {on("e", "c", g)} WHERE c.cuts IS NOT NULL GROUP BY ALL),
pac AS (SELECT {", ".join(f"t.{k}" for k in a)}, len(list_filter(c.cuts, lambda q: q < t.x)) AS bin, count(*) AS ca
        FROM pa t JOIN pcut c ON {on("t", "c", g)} WHERE c.cuts IS NOT NULL AND t.x IS NOT NULL GROUP BY ALL),
pgrid AS (SELECT {", ".join(f"p.{k}" for k in a)}, p.na, c.ne, unnest(range(0, len(c.cuts) + 1)) AS bin
          FROM pag p JOIN pcut c ON {on("p", "c", g)} WHERE c.cuts IS NOT NULL),
pcell AS (SELECT p.*, greatest(COALESCE(e.ce, 0) / p.ne, 1e-6) AS es,
                 greatest(CASE WHEN p.na > 0 THEN COALESCE(t.ca, 0) / p.na ELSE 0 END, 1e-6) AS ac
          FROM pgrid p LEFT JOIN pec e ON {on("p", "e", g)} AND p.bin = e.bin
          LEFT JOIN pac t ON {on("p", "t", a)} AND p.bin = t.bin),
psum AS (SELECT {A}, sum((ac - es) * ln(ac / es)) AS psi FROM pcell GROUP BY {A}),
pout AS (SELECT {", ".join(f"p.{k}" for k in a)}, COALESCE(s.psi, 0) AS psi,
                CAST(CASE WHEN c.cuts IS NULL THEN 0 ELSE len(c.cuts) + 1 END AS INTEGER) AS n_bins, p.na AS n_actual
         FROM pag p LEFT JOIN pcut c ON {on("p", "c", g)} LEFT JOIN psum s ON {on("p", "s", a)}),
pfin AS (SELECT *, CASE WHEN psi < 0.10 THEN 'stable' WHEN psi < 0.25 THEN 'warning' ELSE 'alert' END AS band
         FROM pout)"""
