"""DuckDB SQL equivalents of the queries in :mod:`proteotally.queries.figures`."""

from proteotally.queries.study_sql import (
    FEATURE_WEIGHTS_CTE,
    ISOLATE_WEIGHTS_CTE,
    RANKED_FEATURES_CTE,
)

_CELLS_CTE = f"""{RANKED_FEATURES_CTE},
    kept_terms AS (FROM distributions WHERE level = 'go' AND round(cumulative_sum_perc, 9) < 0.95),
    cells AS (
        SELECT type, isolate, feature AS go, sum(sum_proportion) AS cell_value
        FROM feature_weights SEMI JOIN kept_terms USING (level, type, feature) GROUP BY ALL
    ),
    assembled_cells AS (
        SELECT isolate, go, round(cell_value, 6) AS assembled FROM cells WHERE type = 'assembled'
    ),
    read_cells AS (
        SELECT isolate, go, round(cell_value, 6) AS reads FROM cells WHERE type = 'reads'
    ),
    grid AS (
        FROM (
            SELECT isolate, unnest((SELECT list(DISTINCT go) FROM assembled_cells)) AS go
            FROM (SELECT DISTINCT isolate FROM assembled_cells)
        )
        LEFT JOIN assembled_cells USING (isolate, go) LEFT JOIN read_cells USING (isolate, go)
    )"""


def _build_log_ctes(value_col: str, table: str) -> str:
    return f"""
    logs AS (SELECT type, log10(round({value_col}, 6)) AS x FROM {table} WHERE round({value_col}, 6) > 0),
    extents AS (
        SELECT type, count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS deviation,
               quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
        FROM logs GROUP BY type
    )"""


def _build_histogram_sql(log_ctes: str, bin_count_expr: str) -> str:
    return f"""
    WITH {log_ctes},
    layout AS (SELECT *, (CASE WHEN hi = lo THEN 1 ELSE {bin_count_expr} END)::INT AS b FROM extents),
    binned AS (
        SELECT type, x,
               CASE WHEN hi = lo THEN 0
                    ELSE least(floor(b * (x - lo) / (hi - lo) + 1e-9), b - 1) END AS bin
        FROM logs JOIN layout USING (type)
    )
    SELECT type, bins.bin, lo + bins.bin * (hi - lo) / b AS log_low,
           lo + (bins.bin + 1) * (hi - lo) / b AS log_high, count(x) AS n_values,
           100 * count(x) / max(n) AS "percent"
    FROM (SELECT *, unnest(range(b))::INT AS bin FROM layout) bins
    LEFT JOIN binned USING (type, bin) GROUP BY ALL"""


def _build_density_sql(log_ctes: str) -> str:
    return f"""
    WITH {log_ctes},
    points AS (
        SELECT *, lo + point * (hi - lo) / 199 AS log_value, pow(n, -0.2) * deviation AS h
        FROM (SELECT *, unnest(range(200))::INT AS point FROM extents WHERE hi > lo)
    )
    SELECT type, point, log_value,
           avg(exp(-0.5 * pow((log_value - x) / h, 2)) / (h * sqrt(2 * pi()))) AS density
    FROM points JOIN logs USING (type) GROUP BY ALL"""


_ABUNDANCE_LOGS_CTE = (
    f"{ISOLATE_WEIGHTS_CTE}, {_build_log_ctes('sum_proportion', 'isolate_abundance')}"
)
_CELL_LOGS_CTE = f"{_CELLS_CTE}, {_build_log_ctes('cell_value', 'cells')}"

ABUNDANCE_HISTOGRAM = _build_histogram_sql(_ABUNDANCE_LOGS_CTE, "200")

ABUNDANCE_DENSITY = _build_density_sql(_ABUNDANCE_LOGS_CTE)

CELL_HISTOGRAM = _build_histogram_sql(
    _CELL_LOGS_CTE,
    "ceil(greatest(log2(n) + 1, (hi - lo) * cbrt(n) / nullif(2 * iqr, 0)))",
)

CELL_DENSITY = _build_density_sql(_CELL_LOGS_CTE)

TERM_MATRIX = f"WITH {_CELLS_CTE} SELECT * FROM cells"

FULL_TERM_MATRIX = f"""
    WITH {_CELLS_CTE},
    matrix_rows AS (
        SELECT DISTINCT type, isolate,
               (dense_rank() OVER (PARTITION BY type ORDER BY isolate) - 1)::INT AS row_no
        FROM cells
    ),
    matrix_columns AS (
        SELECT DISTINCT type, go,
               (dense_rank() OVER (PARTITION BY type ORDER BY go) - 1)::INT AS column_no
        FROM cells
    )
    SELECT type, isolate, go, row_no, column_no, cell_value
    FROM matrix_rows JOIN matrix_columns USING (type) LEFT JOIN cells USING (type, isolate, go)"""

FAMILY_MATRIX = f"""
    WITH {FEATURE_WEIGHTS_CTE}
    SELECT type, isolate, feature AS uniref50, sum(sum_proportion) AS cell_value
    FROM feature_weights WHERE level = 'family' AND feature IS NOT NULL GROUP BY ALL"""

MISSING_TERMS = f"""
    WITH {_CELLS_CTE}
    SELECT *, count(*) FILTER (is_missing) OVER () AS n_missing
    FROM (
        SELECT DISTINCT go, go NOT IN (SELECT go FROM read_cells) AS is_missing FROM assembled_cells
    )"""

THRESHOLD_HEATMAP = f"""
    WITH {_CELLS_CTE}
    SELECT isolate, go, CASE WHEN assembled > 1 THEN assembled END AS assembled,
           CASE WHEN isolate NOT IN (SELECT isolate FROM read_cells) THEN 0
                WHEN go NOT IN (SELECT go FROM read_cells) THEN 0
                WHEN reads > 500 THEN reads END AS reads
    FROM grid"""

AXIS_DISTANCES = f"""
    WITH {_CELLS_CTE},
    entries AS (
        SELECT unnest(['isolate', 'go']) AS axis, unnest([isolate, go]) AS name,
               unnest([go, isolate]) AS feature,
               CASE WHEN assembled > 1 THEN assembled ELSE 0 END AS value
        FROM grid
    )
    SELECT axis, a.name AS name_a, b.name AS name_b,
           sqrt(sum(pow(a.value - b.value, 2))) AS distance
    FROM entries a JOIN entries b USING (axis, feature) WHERE a.name < b.name GROUP BY ALL"""
