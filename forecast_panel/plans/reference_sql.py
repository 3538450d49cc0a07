"""Reference SQL for DuckDB, written in the naive form, as an independent check of the jobs.

Each constant computes the same result as the job of the same name, directly
over the raw tables (``forecast_rows``, ``indicator_catalog``,
``forecaster_roster``, ``outturn_quarters``, ``expenditure_shares``)
registered as views.  The carry-forward consensus, for example, is written
as a range join of every month to every earlier row, which is independent of
the interval-expansion plan the Spark job uses.  Jobs whose ties are left
open (positions among fully tied rows) or whose results are approximate have
no entry.
"""

from __future__ import annotations

# The typed panel: lenient parsing of every landed row (empty text is NULL).
TYPED_ROWS_SQL = r"""
SELECT
  NULLIF(institution, '') AS institution,
  NULLIF(institution_type, '') AS institution_type,
  CASE WHEN regexp_full_match(NULLIF(vintage, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(vintage, '%Y-%m-%d') AS DATE) END AS vintage,
  coalesce(lower(regexp_replace(NULLIF(vintage_approx, ''), '^\s+|\s+$', '', 'g'))
           IN ('true', '1', 'yes', 'y'), false) AS vintage_approx,
  CASE WHEN regexp_full_match(NULLIF(target_year, ''), '[+-]?[0-9]+(\.0+)?')
       THEN TRY_CAST(regexp_replace(target_year, '\.0+$', '') AS INTEGER) END AS target_year,
  coalesce(lower(regexp_replace(NULLIF(kind, ''), '^\s+|\s+$', '', 'g')), 'forecast') AS kind,
  NULLIF(indicator, '') AS indicator,
  CASE WHEN regexp_full_match(NULLIF(value, ''), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(value AS DOUBLE) END AS value,
  CASE WHEN regexp_full_match(NULLIF(low, ''), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(low AS DOUBLE) END AS low,
  CASE WHEN regexp_full_match(NULLIF(high, ''), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(high AS DOUBLE) END AS high,
  NULLIF(unit, '') AS unit,
  NULLIF(source_url, '') AS source_url,
  NULLIF(note, '') AS note,
  source_file,
  received_at,
  institution AS raw_institution,
  vintage AS raw_vintage,
  target_year AS raw_target_year,
  indicator AS raw_indicator
FROM forecast_rows
"""

_BASE = f"""
typed AS ({TYPED_ROWS_SQL}),
landed AS (
  SELECT * FROM typed
  WHERE institution IS NOT NULL AND vintage IS NOT NULL
    AND target_year IS NOT NULL AND indicator IS NOT NULL
),
panel AS (
  SELECT institution, institution_type, vintage, vintage_approx, target_year, kind, indicator,
         value, low, high, unit, source_url, note
  FROM landed
),
fc AS (SELECT * FROM panel WHERE kind = 'forecast'),
latest AS (
  SELECT institution, indicator, target_year, vintage, vintage_approx, value, low, high, unit
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY institution, indicator, target_year
      ORDER BY vintage DESC, value DESC NULLS LAST) AS rn
    FROM fc) t
  WHERE rn = 1
),
outturn AS (
  SELECT indicator, CAST(try_strptime(CAST(period AS VARCHAR), '%Y-%m-%d') AS DATE) AS period,
         CAST(value AS DOUBLE) AS value
  FROM outturn_quarters
  WHERE regexp_full_match(CAST(period AS VARCHAR), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(CAST(period AS VARCHAR), '%Y-%m-%d') IS NOT NULL
),
totals AS (
  SELECT indicator, CAST(year(period) AS INTEGER) AS year,
         sum(coalesce(value, 0)) AS total, count(*) AS quarters
  FROM outturn GROUP BY 1, 2 HAVING count(*) = 4
),
growth AS (
  SELECT indicator, year, CAST(prev_year AS INTEGER) AS prev_year,
         (total / prev_total - 1) * 100 AS growth
  FROM (
    SELECT *, lag(year) OVER (PARTITION BY indicator ORDER BY year) AS prev_year,
              lag(total) OVER (PARTITION BY indicator ORDER BY year) AS prev_total
    FROM totals) t
  WHERE prev_year IS NOT NULL AND prev_total <> 0
),
years AS (
  SELECT target_year, bool_or(kind = 'forecast') AS has_forecast FROM panel GROUP BY 1
),
current_year AS (
  SELECT coalesce(min(target_year) FILTER (WHERE has_forecast), min(target_year)) AS cy FROM years
),
agencies AS (
  SELECT institution, CAST(row_number() OVER (
           ORDER BY listed DESC, roster_pos ASC NULLS LAST, institution) AS INTEGER) AS pos,
         listed, present
  FROM (
    SELECT coalesce(r.institution, p.institution) AS institution, r.pos AS roster_pos,
           r.institution IS NOT NULL AS listed, p.institution IS NOT NULL AS present
    FROM forecaster_roster r
    FULL OUTER JOIN (SELECT DISTINCT institution FROM panel) p ON r.institution = p.institution) u
),
monthly_spine AS (
  SELECT indicator, target_year,
         CAST(unnest(generate_series(date_trunc('month', min(vintage)),
                                     date_trunc('month', max(vintage)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM fc GROUP BY indicator, target_year
),
standing AS (
  SELECT indicator, target_year, month, institution, vintage, value FROM (
    SELECT s.indicator, s.target_year, s.month, f.institution, f.vintage, f.value,
           row_number() OVER (
             PARTITION BY s.indicator, s.target_year, s.month, f.institution
             ORDER BY f.vintage DESC, f.value DESC NULLS LAST) AS rn
    FROM monthly_spine s
    JOIN fc f ON f.indicator = s.indicator AND f.target_year = s.target_year
             AND f.vintage <= last_day(s.month)) t
  WHERE rn = 1
),
consensus AS (
  SELECT indicator, target_year, month, avg(value) AS mean, median(value) AS median,
         min(value) AS min, max(value) AS max, count(value) AS n
  FROM standing WHERE value IS NOT NULL
  GROUP BY indicator, target_year, month
),
scored AS (
  SELECT l.institution, l.target_year, l.value, g.growth, l.value - g.growth AS error
  FROM latest l JOIN growth g ON g.indicator = l.indicator AND g.year = l.target_year
  WHERE l.indicator = 'gdp_growth'
),
per_vintage AS (
  SELECT institution, indicator, target_year, vintage, max(value) AS value
  FROM fc GROUP BY 1, 2, 3, 4
),
revisions AS (
  SELECT institution, indicator, target_year, latest, as_of, previous, prior_vintage,
         latest - previous AS change
  FROM (
    SELECT institution, indicator, target_year, value AS latest, vintage AS as_of,
           lead(value) OVER w AS previous, lead(vintage) OVER w AS prior_vintage,
           row_number() OVER w AS rn
    FROM per_vintage
    WINDOW w AS (PARTITION BY institution, indicator, target_year ORDER BY vintage DESC)) t
  WHERE rn = 1
),
problems AS (
  SELECT 1 AS rule_no, 'unknown_indicator' AS rule, p.indicator AS subject, count(*) AS problem_rows
  FROM panel p WHERE p.indicator NOT IN (SELECT indicator FROM indicator_catalog) GROUP BY 3
  UNION ALL
  SELECT 2, 'unknown_kind', kind, count(*) FROM panel
  WHERE kind NOT IN ('forecast', 'actual') GROUP BY 3
  UNION ALL
  SELECT 3, 'unknown_institution_type', institution_type, count(*) FROM panel
  WHERE institution_type IS NOT NULL
    AND institution_type NOT IN ('official', 'international', 'bank', 'other') GROUP BY 3
  UNION ALL
  SELECT 4, 'duplicate_key', key_text, count(*) FROM (
    SELECT institution || ' | ' || strftime(vintage, '%Y-%m-%d') || ' | '
           || CAST(target_year AS VARCHAR) || ' | ' || indicator AS key_text FROM panel) k
  GROUP BY 3 HAVING count(*) > 1
  UNION ALL
  SELECT 5, 'inverted_band', institution || ' | ' || strftime(vintage, '%Y-%m-%d') || ' | '
         || CAST(target_year AS VARCHAR) || ' | ' || indicator, count(*) FROM panel
  WHERE low IS NOT NULL AND high IS NOT NULL AND low > high GROUP BY 3
  UNION ALL
  SELECT 6, 'value_outside_band', institution || ' | ' || strftime(vintage, '%Y-%m-%d') || ' | '
         || CAST(target_year AS VARCHAR) || ' | ' || indicator, count(*) FROM panel
  WHERE value IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL AND low <= high
    AND (value < low OR value > high) GROUP BY 3
)
"""


def _q(body: str, extra: str = "") -> str:
    ctes = _BASE.strip() + ("," + extra.rstrip() if extra else "")
    return "WITH " + ctes + "\n" + body.strip() + "\n"


def _rule(rule_no: int) -> str:
    return _q(
        f"SELECT CAST(rule_no AS INTEGER) AS rule_no, rule, subject, problem_rows "
        f"FROM problems WHERE rule_no = {rule_no}"
    )


PANEL_LOAD_SQL = _q("SELECT * FROM panel")

REJECTED_ROWS_SQL = _q(
    """
SELECT raw_institution AS institution, raw_vintage AS vintage, raw_target_year AS target_year,
       raw_indicator AS indicator, source_file, received_at,
       concat_ws(',', CASE WHEN institution IS NULL THEN 'institution' END,
                      CASE WHEN vintage IS NULL THEN 'vintage' END,
                      CASE WHEN target_year IS NULL THEN 'target_year' END,
                      CASE WHEN indicator IS NULL THEN 'indicator' END) AS reason
FROM typed
WHERE institution IS NULL OR vintage IS NULL OR target_year IS NULL OR indicator IS NULL
"""
)

PANEL_DEDUP_SQL = _q(
    """
SELECT institution, vintage, target_year, indicator, kind, value, low, high, dup_rows FROM (
  SELECT *, count(*) OVER k AS dup_rows,
         row_number() OVER (k ORDER BY value DESC NULLS LAST, kind DESC, low DESC, high DESC) AS rn
  FROM panel
  WINDOW k AS (PARTITION BY institution, vintage, target_year, indicator)) t
WHERE rn = 1
"""
)

PANEL_PROFILE_SQL = _q(
    """
SELECT count(*) AS rows, count(DISTINCT institution) AS institutions,
       count(DISTINCT indicator) AS indicators, max(vintage) AS latest_vintage
FROM panel
"""
)

OUTTURN_LOAD_SQL = _q("SELECT indicator, period, value FROM outturn")

SHARES_UNPIVOT_SQL = _q(
    """
SELECT CAST(year AS INTEGER) AS year, measure, CAST(share AS DOUBLE) AS share FROM (
  UNPIVOT (SELECT year, pce, gce, gfcf_total, gfcf_private, gfcf_public, exports_gs,
                  exports_goods, exports_services, imports_gs, imports_goods, imports_services
           FROM expenditure_shares)
  ON pce, gce, gfcf_total, gfcf_private, gfcf_public, exports_gs, exports_goods,
     exports_services, imports_gs, imports_goods, imports_services
  INTO NAME measure VALUE share) u
WHERE share IS NOT NULL
"""
)

UNKNOWN_INDICATOR_PROBLEMS_SQL = _rule(1)
UNKNOWN_KIND_PROBLEMS_SQL = _rule(2)
UNKNOWN_INSTITUTION_TYPE_PROBLEMS_SQL = _rule(3)
DUPLICATE_KEY_PROBLEMS_SQL = _rule(4)
INVERTED_BAND_PROBLEMS_SQL = _rule(5)
VALUE_OUTSIDE_BAND_PROBLEMS_SQL = _rule(6)

VALIDATION_REPORT_SQL = _q(
    "SELECT CAST(rule_no AS INTEGER) AS rule_no, rule, subject, problem_rows FROM problems"
)

CATALOG_LABEL_CLASHES_SQL = _q(
    """
SELECT label, count(*) AS indicators, string_agg(indicator, ', ' ORDER BY indicator) AS keys
FROM indicator_catalog GROUP BY label HAVING count(*) > 1
"""
)

MONTH_SPINE_SQL = _q("SELECT indicator, target_year, month FROM monthly_spine")

CARRY_FORWARD_SQL = _q("SELECT indicator, target_year, month, institution, vintage, value FROM standing")

CONSENSUS_MONTHLY_SQL = _q("SELECT * FROM consensus")

CONSENSUS_HEADLINE_SQL = _q(
    """
SELECT l.indicator, l.target_year, l.month, l.mean, l.mean - f.mean AS drift, f.month AS since,
       l.max - l.min AS dispersion, l.n
FROM (SELECT *, row_number() OVER (PARTITION BY indicator, target_year ORDER BY month DESC) AS rn
      FROM consensus) l
JOIN (SELECT *, row_number() OVER (PARTITION BY indicator, target_year ORDER BY month) AS rn
      FROM consensus) f
  ON f.indicator = l.indicator AND f.target_year = l.target_year AND f.rn = 1
WHERE l.rn = 1
"""
)

CONSENSUS_ERROR_BY_MONTH_SQL = _q(
    """
SELECT c.indicator, c.target_year, c.month, c.mean, g.growth, c.mean - g.growth AS error,
       CAST(12 * (c.target_year - year(c.month)) + 12 - month(c.month) AS INTEGER) AS months_to_close
FROM consensus c JOIN growth g ON g.indicator = c.indicator AND g.year = c.target_year
"""
)

LATEST_VINTAGE_SQL = _q("SELECT * FROM latest")

LATEST_AS_OF_SQL = _q(
    """
SELECT institution, indicator, target_year, vintage, value FROM (
  SELECT *, row_number() OVER (PARTITION BY institution, indicator, target_year
                               ORDER BY vintage DESC, value DESC NULLS LAST) AS rn
  FROM fc WHERE vintage <= DATE '2020-12-31') t
WHERE rn = 1
"""
)

SNAPSHOT_STATS_SQL = _q(
    """
SELECT indicator, target_year, count(*) AS forecasters, avg(value) AS mean,
       median(value) AS median, max(value) - min(value) AS spread
FROM latest GROUP BY indicator, target_year
"""
)

FORECAST_COMPARISON_SQL = _q(
    """
SELECT l.indicator, l.target_year, l.institution, coalesce(c.label, l.indicator) AS label,
       l.vintage, l.value,
       CAST(row_number() OVER (PARTITION BY l.indicator, l.target_year
                               ORDER BY l.value ASC NULLS LAST, l.institution) AS INTEGER) AS rank,
       count(*) OVER s AS forecasters, avg(l.value) OVER s AS mean, median(l.value) OVER s AS median,
       max(l.value) OVER s - min(l.value) OVER s AS spread
FROM latest l LEFT JOIN indicator_catalog c ON c.indicator = l.indicator
WINDOW s AS (PARTITION BY l.indicator, l.target_year)
"""
)

PUBLISHED_BANDS_SQL = _q(
    """
SELECT institution, indicator, target_year, low, value, high FROM latest
WHERE low IS NOT NULL AND high IS NOT NULL
"""
)

INSTITUTION_FRESHNESS_SQL = _q(
    """
SELECT institution, max(vintage) AS as_of,
       bool_or(vintage_approx) FILTER (WHERE vintage = newest) AS approx
FROM (SELECT *, max(vintage) OVER (PARTITION BY institution) AS newest FROM latest) t
GROUP BY institution
"""
)

AVAILABLE_YEARS_SQL = _q(
    """
SELECT target_year, has_forecast,
       coalesce(target_year = (SELECT max(target_year) FROM years WHERE has_forecast), false) AS is_newest,
       target_year = (SELECT cy FROM current_year) AS is_oldest
FROM years
"""
)

RESOLVE_UNIT_SQL = _q(
    """
SELECT s.indicator, s.target_year, coalesce(u.unit, c.unit, '') AS unit
FROM (SELECT DISTINCT indicator, target_year FROM latest) s
LEFT JOIN (
  SELECT indicator, target_year, unit FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, target_year
                                 ORDER BY value ASC NULLS LAST, institution) AS rn
    FROM latest WHERE unit IS NOT NULL) t WHERE rn = 1) u
  ON u.indicator = s.indicator AND u.target_year = s.target_year
LEFT JOIN indicator_catalog c ON c.indicator = s.indicator
"""
)

HISTORY_UNIT_SQL = _q(
    """
SELECT s.indicator, s.target_year, coalesce(u.unit, c.unit, '') AS unit
FROM (SELECT DISTINCT indicator, target_year FROM fc) s
LEFT JOIN (
  SELECT indicator, target_year, unit FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, target_year
                                 ORDER BY institution, vintage, unit) AS rn
    FROM fc WHERE unit IS NOT NULL) t WHERE rn = 1) u
  ON u.indicator = s.indicator AND u.target_year = s.target_year
LEFT JOIN indicator_catalog c ON c.indicator = s.indicator
"""
)

INSTITUTION_ACTIVITY_SQL = _q(
    """
SELECT institution, count(*) AS rows, count(DISTINCT vintage) AS rounds,
       count(DISTINCT indicator) AS indicators,
       count(DISTINCT indicator || chr(31) || CAST(target_year AS VARCHAR)) AS slices,
       min(vintage) AS first_vintage, max(vintage) AS last_vintage
FROM panel GROUP BY institution
"""
)

REVISION_DEPTH_SQL = _q(
    """
SELECT indicator, target_year, count(DISTINCT vintage) AS vintages,
       count(DISTINCT vintage) >= 2 AS has_revisions
FROM fc GROUP BY indicator, target_year
"""
)

LATEST_REVISION_SQL = _q("SELECT * FROM revisions")

REVISION_REPORT_SQL = _q(
    """
SELECT indicator, target_year, institution, latest, as_of, previous, prior_vintage, change,
       CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' END AS direction,
       CAST(row_number() OVER (PARTITION BY indicator, target_year
                               ORDER BY latest DESC NULLS LAST, institution) AS INTEGER) AS rank
FROM revisions
"""
)

REVISION_COUNTS_SQL = _q(
    """
SELECT institution, count(*) FILTER (WHERE value > prev) AS up,
       count(*) FILTER (WHERE value < prev) AS down,
       count(*) FILTER (WHERE value = prev) AS unchanged,
       avg(abs(value - prev)) AS mean_abs_change
FROM (SELECT *, lag(value) OVER (PARTITION BY institution, indicator, target_year
                                 ORDER BY vintage) AS prev
      FROM per_vintage) t
WHERE value IS NOT NULL AND prev IS NOT NULL
GROUP BY institution
"""
)

OUT_OF_ORDER_ROUNDS_SQL = _q(
    """
SELECT r.institution, r.indicator, r.target_year, r.vintage, r.received_at,
       max(o.vintage) AS newest_seen,
       CAST(datediff('day', r.vintage, CAST(r.received_at AS DATE)) AS INTEGER) AS lag_days
FROM (SELECT *, row_number() OVER () AS rid FROM landed WHERE kind = 'forecast') r
JOIN (SELECT * FROM landed WHERE kind = 'forecast') o
  ON o.institution = r.institution AND o.indicator = r.indicator
 AND o.target_year = r.target_year AND o.received_at < r.received_at
GROUP BY r.rid, r.institution, r.indicator, r.target_year, r.vintage, r.received_at
HAVING max(o.vintage) > r.vintage
"""
)

ANNUAL_TOTALS_SQL = _q("SELECT * FROM totals")

ANNUAL_GROWTH_SQL = _q("SELECT * FROM growth")

OUTTURN_SCORING_SQL = _q(
    """
SELECT institution, target_year, value, growth, error,
       CASE WHEN error IS NOT NULL THEN least(abs(error) / 2, 1) * 0.55 END AS severity,
       CASE WHEN error IS NULL OR least(abs(error) / 2, 1) * 0.55 < 0.02 THEN NULL
            WHEN error > 0 THEN 'optimistic' WHEN error < 0 THEN 'pessimistic' END AS grade
FROM scored
"""
)

ERROR_GRADE_SQL = _q(
    """
SELECT institution, target_year, error,
       CASE WHEN error IS NOT NULL THEN least(abs(error) / 2, 1) * 0.55 END AS severity,
       CASE WHEN error IS NULL OR least(abs(error) / 2, 1) * 0.55 < 0.02 THEN NULL
            WHEN error > 0 THEN 'optimistic' WHEN error < 0 THEN 'pessimistic' END AS grade
FROM scored
"""
)

FORECAST_ACCURACY_SQL = _q(
    """
SELECT institution, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error, count(*) AS years
FROM scored WHERE error IS NOT NULL GROUP BY institution
"""
)

SCORED_OUTTURNS_SQL = _q(
    """
SELECT year, growth FROM growth
WHERE indicator = 'gdp_growth' AND year IN (SELECT target_year FROM scored)
"""
)

RECENT_OUTTURNS_SQL = _q(
    """
SELECT indicator, year, growth, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY indicator ORDER BY year DESC) AS INTEGER) AS rank
  FROM growth) t
WHERE rank <= 10
"""
)

ACCURACY_BY_INDICATOR_SQL = _q(
    """
SELECT l.institution, l.indicator, avg(l.value - g.growth) AS mean_error,
       avg(abs(l.value - g.growth)) AS mean_abs_error, count(*) AS years
FROM latest l JOIN growth g ON g.indicator = l.indicator AND g.year = l.target_year
WHERE l.value IS NOT NULL
GROUP BY l.institution, l.indicator
"""
)

ACCURACY_BY_HORIZON_SQL = _q(
    """
SELECT d.indicator, CAST(12 * (d.target_year - year(d.vintage)) + 12 - month(d.vintage) AS INTEGER) AS horizon,
       count(*) AS n, avg(d.value - g.growth) AS mean_error, avg(abs(d.value - g.growth)) AS mean_abs_error
FROM (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY institution, vintage, target_year, indicator
                                 ORDER BY value DESC NULLS LAST, kind DESC) AS rn
    FROM panel) t
  WHERE rn = 1) d
JOIN growth g ON g.indicator = d.indicator AND g.year = d.target_year
WHERE d.kind = 'forecast' AND d.value IS NOT NULL
GROUP BY 1, 2
"""
)

BAND_COVERAGE_SQL = _q(
    """
SELECT l.institution, count(*) AS bands,
       count(*) FILTER (WHERE l.low <= g.growth AND g.growth <= l.high) AS covered,
       count(*) FILTER (WHERE l.low <= g.growth AND g.growth <= l.high) / count(*) AS rate
FROM latest l JOIN growth g ON g.indicator = l.indicator AND g.year = l.target_year
WHERE l.low IS NOT NULL AND l.high IS NOT NULL AND l.low <= l.high
GROUP BY l.institution
"""
)

AVAILABLE_INDICATORS_SQL = _q(
    """
SELECT indicator, known,
       CAST(row_number() OVER (ORDER BY known DESC, cat_pos ASC NULLS LAST, indicator) AS INTEGER) AS pos
FROM (SELECT p.indicator, c.pos AS cat_pos, c.indicator IS NOT NULL AS known
      FROM (SELECT DISTINCT indicator FROM panel) p
      LEFT JOIN indicator_catalog c ON c.indicator = p.indicator) t
"""
)

ORDERED_INSTITUTIONS_SQL = _q("SELECT * FROM agencies")

MISSING_INSTITUTIONS_SQL = _q(
    """
SELECT institution, institution_type, CAST(pos AS INTEGER) AS pos FROM forecaster_roster
WHERE institution NOT IN (SELECT institution FROM panel)
"""
)

ACTIVE_INSTITUTIONS_SQL = _q(
    """
SELECT a.institution, a.pos FROM agencies a
WHERE a.institution IN (
  SELECT l.institution FROM latest l, current_year y
  WHERE l.indicator IN (SELECT indicator FROM indicator_catalog)
    AND l.target_year IN (y.cy, y.cy + 1))
"""
)

YEAR_AHEAD_COMPARISON_SQL = _q(
    """
SELECT a.pos, l.institution, l.target_year, l.value
FROM latest l JOIN agencies a ON a.institution = l.institution, current_year y
WHERE l.indicator = 'gdp_growth' AND l.target_year IN (y.cy, y.cy + 1) AND l.value IS NOT NULL
"""
)

BASE_YEAR_ACTUALS_SQL = _q(
    """
SELECT indicator, institution, vintage, value FROM (
  SELECT p.*, row_number() OVER (
           PARTITION BY p.indicator
           ORDER BY r.pos ASC NULLS LAST, p.vintage, p.institution, p.value DESC NULLS LAST) AS rn
  FROM panel p LEFT JOIN forecaster_roster r ON r.institution = p.institution, current_year y
  WHERE p.kind = 'actual' AND p.target_year = y.cy - 1) t
WHERE rn = 1
"""
)

LATEST_SHARES_SQL = _q(
    """
SELECT c.indicator, CAST(u.year AS INTEGER) AS year, CAST(u.share AS DOUBLE) AS share
FROM (UNPIVOT (SELECT * FROM expenditure_shares
               WHERE year = (SELECT max(year) FROM expenditure_shares))
      ON pce, gce, gfcf_total, gfcf_private, gfcf_public, exports_gs, exports_goods,
         exports_services, imports_gs, imports_goods, imports_services
      INTO NAME measure VALUE share) u
JOIN indicator_catalog c ON c.share_column = u.measure
WHERE u.share IS NOT NULL
UNION ALL
SELECT 'gdp_growth', CAST(max(year) AS INTEGER), 100.0 FROM expenditure_shares
HAVING max(year) IS NOT NULL
"""
)

_GRID = """
grid AS (
  SELECT c.indicator, y.target_year, a.institution, l.value,
         coalesce(l.vintage_approx, false) AS stale, l.institution IS NOT NULL AS has_row,
         c.decimals
  FROM indicator_catalog c
  CROSS JOIN (SELECT cy AS target_year FROM current_year UNION ALL SELECT cy + 1 FROM current_year) y
  CROSS JOIN agencies a
  LEFT JOIN latest l ON l.indicator = c.indicator AND l.target_year = y.target_year
                    AND l.institution = a.institution
)
"""

DETAIL_GRID_SQL = _q(
    "SELECT indicator, target_year, institution, value, stale, has_row FROM grid", extra=_GRID
)

FORMATTED_CELLS_SQL = _q(
    """
SELECT indicator, target_year, institution,
       CASE WHEN value IS NULL THEN ''
            WHEN decimals = 0 THEN format('{:,.0f}', value)
            WHEN decimals = 1 THEN format('{:,.1f}', value)
            WHEN decimals = 2 THEN format('{:,.2f}', value)
            WHEN decimals = 3 THEN format('{:,.3f}', value) END AS text
FROM grid
""",
    extra=_GRID,
)

CADENCE_PROFILE_SQL = _q(
    """
SELECT institution, count(*) AS rounds,
       CAST(datediff('day', min(vintage), max(vintage)) AS INTEGER) AS span_days,
       CAST(median(gap) AS DOUBLE) AS median_gap_days,
       coalesce(median(gap) BETWEEN 80 AND 100, false) AS is_quarterly,
       CASE WHEN datediff('day', min(vintage), max(vintage)) <= 400 THEN 3
            WHEN datediff('day', min(vintage), max(vintage)) <= 1100 THEN 6 ELSE 12 END AS step_months
FROM (SELECT institution, vintage,
             datediff('day', lag(vintage) OVER (PARTITION BY institution ORDER BY vintage), vintage) AS gap
      FROM (SELECT DISTINCT institution, vintage FROM fc) d) t
GROUP BY institution
"""
)


FORECAST_VALIDITY_SQL = _q(
    """
SELECT institution, indicator, target_year, received_at AS valid_from, lead(received_at) OVER s AS valid_to, vintage, value
FROM (
  SELECT *, lag(vintage) OVER s AS old_vintage, lag(value) OVER s AS old_value FROM (
    SELECT m.*, f.vintage, f.value, row_number() OVER (
             PARTITION BY m.institution, m.indicator, m.target_year, m.received_at
             ORDER BY f.vintage DESC, f.value DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT institution, indicator, target_year, received_at FROM landed WHERE kind = 'forecast') m
    JOIN landed f ON f.kind = 'forecast' AND f.institution = m.institution AND f.indicator = m.indicator
                 AND f.target_year = m.target_year AND f.received_at <= m.received_at) k
  WHERE rn = 1
  WINDOW s AS (PARTITION BY institution, indicator, target_year ORDER BY received_at)) c
WHERE old_vintage IS DISTINCT FROM vintage OR old_value IS DISTINCT FROM value
WINDOW s AS (PARTITION BY institution, indicator, target_year ORDER BY received_at)
"""
)

LANDING_REVIEW_SQL = _q(
    """
SELECT t.source_file, t.rows, t.rejected, coalesce(j.keys, 0) AS keys, coalesce(j.added, 0) AS added,
       coalesce(j.rewritten, 0) AS rewritten, coalesce(j.repeated, 0) AS repeated
FROM (SELECT source_file, count(*) AS rows, count(*) FILTER (
               institution IS NULL OR vintage IS NULL OR target_year IS NULL OR indicator IS NULL) AS rejected
      FROM typed GROUP BY 1) t
LEFT JOIN (
  SELECT source_file, count(*) AS keys, count(*) FILTER (held_at IS NULL) AS added,
         count(*) FILTER (held_at IS NOT NULL AND held IS DISTINCT FROM value) AS rewritten,
         count(*) FILTER (held_at IS NOT NULL AND held IS NOT DISTINCT FROM value) AS repeated
  FROM (
    SELECT k.source_file, k.value, o.received_at AS held_at, o.value AS held, row_number() OVER (
             PARTITION BY k.source_file, k.institution, k.vintage, k.target_year, k.indicator
             ORDER BY o.received_at DESC NULLS LAST, o.value DESC NULLS LAST) AS rn
    FROM (SELECT source_file, institution, vintage, target_year, indicator, min(received_at) AS first_at, max(value) AS value
          FROM landed GROUP BY 1, 2, 3, 4, 5) k
    LEFT JOIN landed o ON o.institution = k.institution AND o.vintage = k.vintage AND o.target_year = k.target_year
                      AND o.indicator = k.indicator AND o.received_at < k.first_at) h
  WHERE rn = 1 GROUP BY 1) j ON j.source_file = t.source_file
"""
)

# Every late round and month again from the rows known before and after it.
CONSENSUS_REVISION_IMPACT_SQL = _q(
    """
SELECT indicator, target_year, institution, vintage, received_at, month, mean_before, mean_after,
       CASE WHEN abs(mean_after - mean_before) < 1e-9 THEN 0 ELSE mean_after - mean_before END AS change
FROM (
  SELECT indicator, target_year, institution, vintage, received_at, month,
         avg(value) FILTER (NOT own) AS mean_before, avg(value) FILTER (own) AS mean_after,
         max(value) FILTER (NOT own AND other = institution) AS old_value,
         max(value) FILTER (own AND other = institution) AS new_value
  FROM (
    SELECT r.*, f.institution AS other, f.value, own, row_number() OVER (
             PARTITION BY r.indicator, r.target_year, r.institution, r.vintage, r.received_at, r.month, own, f.institution
             ORDER BY f.vintage DESC, f.value DESC NULLS LAST) AS rn
    FROM (
      SELECT *, CAST(unnest(generate_series(date_trunc('month', vintage), date_trunc('month', received_at) - INTERVAL 1 MONTH,
                                            INTERVAL 1 MONTH)) AS DATE) AS month
      FROM (SELECT DISTINCT indicator, target_year, institution, vintage, received_at FROM landed WHERE kind = 'forecast') d) r
    CROSS JOIN (VALUES (false), (true)) o(own)
    JOIN landed f ON f.kind = 'forecast' AND f.indicator = r.indicator AND f.target_year = r.target_year
                 AND f.vintage <= last_day(r.month)
                 AND (f.received_at < r.received_at OR (own AND f.institution = r.institution AND f.vintage = r.vintage
                                                        AND f.received_at = r.received_at))
    WHERE EXISTS (SELECT 1 FROM landed s WHERE s.kind = 'forecast' AND s.indicator = r.indicator AND s.target_year = r.target_year
                  AND s.received_at < r.received_at AND s.vintage >= r.month)) k
  WHERE rn = 1 GROUP BY 1, 2, 3, 4, 5, 6) m
WHERE mean_before IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""
)

FORECASTER_HERDING_SQL = _q(
    """
SELECT institution, indicator, target_year, vintage, prior_vintage, previous, value, consensus, n,
       CASE WHEN abs(toward) < 1e-9 THEN 0 ELSE toward END AS toward
FROM (
  SELECT p.*, c.mean AS consensus, c.n, abs(previous - c.mean) - abs(p.value - c.mean) AS toward
  FROM (SELECT *, lag(vintage) OVER s AS prior_vintage, lag(value) OVER s AS previous FROM per_vintage
        WINDOW s AS (PARTITION BY institution, indicator, target_year ORDER BY vintage)) p
  LEFT JOIN consensus c ON c.indicator = p.indicator AND c.target_year = p.target_year
                       AND c.month = date_trunc('month', p.vintage) - INTERVAL 1 MONTH
  WHERE p.value IS NOT NULL AND previous IS NOT NULL) t
"""
)

GROWTH_CONTRIBUTIONS_SQL = _q(
    """
SELECT *, growth - (consumption + government + investment + exports + imports) AS gap FROM (
  SELECT p.institution, p.vintage, p.target_year, p.gdp_growth AS growth, s.pce * p.private_consumption / 100 AS consumption,
         s.gce * p.public_consumption / 100 AS government, s.gfcf_total * p.gfcf / 100 AS investment,
         s.exports_gs * p.exports_volume / 100 AS exports, -s.imports_gs * p.imports_volume / 100 AS imports
  FROM (PIVOT (SELECT institution, vintage, target_year, indicator, value FROM per_vintage)
        ON indicator IN ('gdp_growth', 'private_consumption', 'public_consumption', 'gfcf', 'exports_volume', 'imports_volume')
        USING max(value)) p
  JOIN (SELECT *, lead(year) OVER (ORDER BY year) AS next_year FROM expenditure_shares) s
    ON s.year < p.target_year AND (s.next_year IS NULL OR s.next_year >= p.target_year)) t
WHERE growth + consumption + government + investment + exports + imports IS NOT NULL
"""
)

_SPELLINGS = r"""
spelled AS (
  SELECT institution, count(*) AS rows, lower(trim(regexp_replace(institution, '[\s\p{Z}]+', ' ', 'g'))) AS name
  FROM panel GROUP BY institution
)
"""

FORECASTER_NAME_VARIANTS_SQL = _q(
    r"""
SELECT s.institution,
       coalesce((SELECT first(r.institution ORDER BY r.pos) FROM forecaster_roster r
                 WHERE lower(trim(regexp_replace(r.institution, '[\s\p{Z}]+', ' ', 'g'))) = s.name),
                (SELECT first(o.institution ORDER BY o.rows DESC, o.institution) FROM spelled o WHERE o.name = s.name)) AS suggested,
       s.rows,
       (SELECT count(*) FROM (SELECT n.name FROM latest l JOIN spelled n ON n.institution = l.institution
                              GROUP BY n.name, l.indicator, l.target_year HAVING count(*) > 1) d WHERE d.name = s.name) AS double_slices
FROM spelled s
WHERE (SELECT count(*) FROM spelled o WHERE o.name = s.name) > 1
""",
    extra=_SPELLINGS,
)

SLICE_BRIEFING_SQL = _q(
    """
SELECT l.indicator, l.target_year, coalesce(any_value(k.label), l.indicator) AS label,
       count(*) AS forecasters, avg(l.value) AS mean, median(l.value) AS median, max(l.value) - min(l.value) AS spread,
       first(l.institution ORDER BY l.value, l.institution) FILTER (l.value IS NOT NULL) AS lowest,
       first(l.institution ORDER BY l.value DESC, l.institution) FILTER (l.value IS NOT NULL) AS highest,
       count(*) FILTER (r.change > 0) AS revised_up, count(*) FILTER (r.change < 0) AS revised_down,
       any_value(CASE WHEN abs(h.drift) < 1e-9 THEN 0 ELSE h.drift END) AS drift
FROM latest l
JOIN revisions r ON r.institution = l.institution AND r.indicator = l.indicator AND r.target_year = l.target_year
LEFT JOIN indicator_catalog k ON k.indicator = l.indicator
LEFT JOIN (SELECT indicator, target_year, arg_max(mean, month) - arg_min(mean, month) AS drift FROM consensus GROUP BY 1, 2) h
  ON h.indicator = l.indicator AND h.target_year = l.target_year
GROUP BY l.indicator, l.target_year
"""
)


_REALISED = """
ranked_actuals AS (
  SELECT p.indicator, p.target_year AS year, p.value, p.institution, row_number() OVER (
           PARTITION BY p.indicator, p.target_year
           ORDER BY r.pos NULLS LAST, p.vintage, p.institution, p.value DESC) AS rn
  FROM panel p LEFT JOIN forecaster_roster r ON r.institution = p.institution
  WHERE p.kind = 'actual' AND p.value IS NOT NULL AND p.vintage > make_date(p.target_year, 12, 31)
),
realised AS (
  SELECT indicator, year, growth AS value, 'quarters' AS source, CAST(NULL AS VARCHAR) AS institution FROM growth
  UNION ALL
  SELECT indicator, year, value, 'panel', institution FROM ranked_actuals a
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM growth g WHERE g.indicator = a.indicator AND g.year = a.year)
),
published AS (
  SELECT institution, vintage, target_year, indicator, max(value) AS value
  FROM fc WHERE value IS NOT NULL GROUP BY ALL
)
"""

REALISED_VALUES_SQL = _q("SELECT * FROM realised", _REALISED)

FORECAST_SKILL_SQL = _q(
    """
SELECT p.institution, p.indicator, count(*) AS n, avg(abs(p.value - r.value)) AS mean_abs_error,
       avg(abs(c.mean - r.value)) AS rival_error,
       CASE WHEN avg(abs(c.mean - r.value)) >= 1e-9
            THEN 1 - avg(abs(p.value - r.value)) / avg(abs(c.mean - r.value)) END AS skill
FROM published p
JOIN realised r ON r.indicator = p.indicator AND r.year = p.target_year
JOIN consensus c ON c.indicator = p.indicator AND c.target_year = p.target_year
 AND c.month = date_trunc('month', p.vintage) - INTERVAL 1 MONTH
WHERE year(p.vintage) <= p.target_year
GROUP BY p.institution, p.indicator
""",
    _REALISED,
)

ACCURACY_WEIGHTED_CONSENSUS_SQL = _q(
    """
SELECT indicator, target_year, month, count(*) AS n, count(*) FILTER (k > 0) AS scored, avg(value) AS mean,
       sum(w * value) / sum(w) AS weighted_mean
FROM (
  SELECT *, CASE WHEN p >= 1e-12 THEN (k + 1) / (s + p) ELSE 1 END AS w
  FROM (
    SELECT st.indicator, st.target_year, st.month, st.value,
           coalesce(o.k, 0) AS k, coalesce(o.s, 0) AS s, e.p
    FROM standing st
    LEFT JOIN (SELECT m.month, x.institution, x.indicator, count(*) AS k, sum(x.square) AS s
               FROM months m JOIN errors x ON m.month >= x.known GROUP BY ALL) o
      ON o.month = st.month AND o.institution = st.institution AND o.indicator = st.indicator
    LEFT JOIN (SELECT m.month, x.indicator, avg(x.square) AS p
               FROM months m JOIN errors x ON m.month >= x.known GROUP BY ALL) e
      ON e.month = st.month AND e.indicator = st.indicator
    WHERE st.value IS NOT NULL) known) weighted
GROUP BY indicator, target_year, month
""",
    _REALISED
    + """,
months AS (SELECT DISTINCT month FROM standing),
errors AS (
  SELECT f.institution, f.indicator, (f.value - r.value) ** 2 AS square, make_date(f.target_year + 1, 4, 1) AS known
  FROM (SELECT *, row_number() OVER (PARTITION BY institution, indicator, target_year
                                     ORDER BY vintage DESC, value DESC NULLS LAST) AS rn
        FROM fc WHERE year(vintage) <= target_year) f
  JOIN realised r ON r.indicator = f.indicator AND r.year = f.target_year
  WHERE f.rn = 1 AND f.value IS NOT NULL
)""",
)

def _mean_distance(start: str, end: str) -> str:
    """Mean distance between the outturn and a value drawn evenly from start to end."""
    return (
        f"CASE WHEN outturn <= {start} THEN ({start} + {end}) / 2 - outturn WHEN outturn >= {end} THEN outturn - ({start} + {end}) / 2 "
        f"ELSE ((outturn - {start}) ** 2 + ({end} - outturn) ** 2) / (2 * ({end} - {start})) END"
    )


# The score as the mean distance between a draw and the outturn, less half of that between two draws, which
# lie a third of the range's width apart on average.
BAND_SCORES_SQL = _q(
    f"""
SELECT institution, indicator, target_year, value, outturn, has_range,
       CASE WHEN has_range
            THEN ({_mean_distance("low", "value")}) / 2 + ({_mean_distance("value", "high")}) / 2 - (high - low) / 6
            ELSE abs(value - outturn) END AS score
FROM (
  SELECT f.institution, f.indicator, f.target_year, f.value, r.value AS outturn, f.low, f.high,
         coalesce(f.low <= f.value AND f.value <= f.high, false) AS has_range
  FROM (SELECT *, row_number() OVER (PARTITION BY institution, indicator, target_year
          ORDER BY vintage DESC, value DESC NULLS LAST, low DESC NULLS LAST, high DESC NULLS LAST) AS rn FROM fc) f
  JOIN realised r ON r.indicator = f.indicator AND r.year = f.target_year
  WHERE f.rn = 1 AND f.value IS NOT NULL) t
""",
    _REALISED,
)

TYPING_SLIPS_SQL = _q(
    """
SELECT institution, vintage, target_year, indicator, value, m AS median, value * factor AS suggested
FROM (
  SELECT *, row_number() OVER (PARTITION BY institution, vintage, target_year, indicator
                               ORDER BY round(abs(value * factor - m), 9), factor) AS rn
  FROM (
    SELECT *, median(abs(value - m)) OVER (PARTITION BY indicator, target_year) AS s
    FROM (SELECT *, median(value) OVER (PARTITION BY indicator, target_year) AS m FROM published) a) b
  CROSS JOIN (SELECT unnest([0.001, 0.01, 0.1, 10, 100, 1000])::DOUBLE AS factor) f
  WHERE s >= 1e-9 AND abs(value - m) - 10 * s >= 1e-9) c
WHERE rn = 1 AND abs(value * factor - m) - 3 * s < 1e-9
""",
    _REALISED,
)


# Rounds after which a forecaster's next one came late or not at all.
OVERDUE_ROUNDS_SQL = f"""
WITH {_BASE},
arrivals AS (SELECT institution, received_at, max(vintage) AS vintage FROM landed WHERE kind = 'forecast' GROUP BY ALL),
rounds AS (
  SELECT * FROM arrivals a
  WHERE NOT EXISTS (SELECT 1 FROM arrivals b WHERE b.institution = a.institution AND b.received_at < a.received_at AND b.vintage >= a.vintage)
),
gaps AS (
  SELECT *, vintage - lag(vintage) OVER by_arrival AS gap, lead(received_at) OVER by_arrival AS next_received
  FROM rounds WINDOW by_arrival AS (PARTITION BY institution ORDER BY received_at)
),
deadlines AS (
  SELECT *, CAST(received_at AS DATE) + CAST(ceil(median(gap) OVER (PARTITION BY institution ORDER BY received_at) + 30) AS INTEGER) AS due
  FROM gaps
)
SELECT institution, vintage, due, next_received FROM deadlines
WHERE gap IS NOT NULL AND due < CAST(coalesce(next_received, (SELECT max(received_at) FROM forecast_rows)) AS DATE)
"""

# Views of all forecasters at the start and the end of each month in which rows of a slice arrived.
MONTHLY_DIGEST_SQL = f"""
WITH {_BASE},
arrived AS (SELECT * FROM landed WHERE kind = 'forecast'),
months AS (SELECT DISTINCT indicator, target_year, CAST(date_trunc('month', received_at) AS DATE) AS month FROM arrived),
views AS (
  SELECT m.indicator, m.target_year, m.month, a.institution,
         max({{'vintage': vintage, 'known': value IS NOT NULL, 'value': value}}) FILTER (received_at < m.month).value AS before,
         max({{'vintage': vintage, 'known': value IS NOT NULL, 'value': value}}).value AS after
  FROM months m JOIN arrived a
    ON a.indicator = m.indicator AND a.target_year = m.target_year AND a.received_at < m.month + INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT indicator, target_year, month,
       count(*) FILTER (before IS NULL AND after IS NOT NULL) AS entered,
       count(*) FILTER (before IS NOT NULL AND after IS NULL) AS withdrawn,
       count(*) FILTER (after > before) AS raised,
       count(*) FILTER (after < before) AS lowered,
       avg(before) AS mean_before, avg(after) AS mean_after
FROM views GROUP BY ALL
HAVING bool_or(before IS DISTINCT FROM after)
"""


def reference_queries() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        "annual_totals": ANNUAL_TOTALS_SQL,
        "annual_growth": ANNUAL_GROWTH_SQL,
        "outturn_scoring": OUTTURN_SCORING_SQL,
        "error_grade": ERROR_GRADE_SQL,
        "forecast_accuracy": FORECAST_ACCURACY_SQL,
        "scored_outturns": SCORED_OUTTURNS_SQL,
        "recent_outturns": RECENT_OUTTURNS_SQL,
        "accuracy_by_horizon": ACCURACY_BY_HORIZON_SQL,
        "accuracy_by_indicator": ACCURACY_BY_INDICATOR_SQL,
        "band_coverage": BAND_COVERAGE_SQL,
        "cadence_profile": CADENCE_PROFILE_SQL,
        "forecast_validity": FORECAST_VALIDITY_SQL,
        "landing_review": LANDING_REVIEW_SQL,
        "consensus_revision_impact": CONSENSUS_REVISION_IMPACT_SQL,
        "forecaster_herding": FORECASTER_HERDING_SQL,
        "growth_contributions": GROWTH_CONTRIBUTIONS_SQL,
        "forecaster_name_variants": FORECASTER_NAME_VARIANTS_SQL,
        "slice_briefing": SLICE_BRIEFING_SQL,
        "realised_values": REALISED_VALUES_SQL,
        "forecast_skill": FORECAST_SKILL_SQL,
        "accuracy_weighted_consensus": ACCURACY_WEIGHTED_CONSENSUS_SQL,
        "band_scores": BAND_SCORES_SQL,
        "typing_slips": TYPING_SLIPS_SQL,
        "monthly_digest": MONTHLY_DIGEST_SQL,
        "overdue_rounds": OVERDUE_ROUNDS_SQL,
    }
