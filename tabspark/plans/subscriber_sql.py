"""Reference SQL (DuckDB dialect) for the subscriber reports, used to test them.

Each constant is a complete query over a view named ``subscribers`` and states
independently what the matching report in ``subscriber_reports`` returns.
"""

from tabspark.functions.text import PLAIN_NUMBER, WHITE_SPACE
from tabspark.sources import telco

_WS = " || ".join(f"chr({ord(ch)})" for ch in WHITE_SPACE)


def _trim(c: str) -> str:
    return f"trim({c}, {_WS})"


def _number(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({_trim(c)}, '{PLAIN_NUMBER}', 0), '') AS DOUBLE)"


_CAT = list(telco.CATEGORICAL_COLUMNS)
_NUM = list(telco.NUMERIC_COLUMNS)
_DATA = list(telco.DATA_COLUMNS)

_CLEAN_SELECT = ",\n    ".join(
    ["SeniorCitizen", "tenure", "CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges",
     f"{_number('TotalCharges')} AS TotalCharges", f"{_trim('Churn')} AS Churn", "source_file", "ingested_at"]
    + [f"{_trim(c)} AS {c}" for c in _CAT]
)
_HAS_DATA = " OR ".join(
    ["SeniorCitizen IS NOT NULL", "tenure IS NOT NULL", "(MonthlyCharges IS NOT NULL AND NOT isnan(MonthlyCharges))",
     f"{_number('TotalCharges')} IS NOT NULL", "Churn IS NOT NULL"]
    + [f"{c} IS NOT NULL" for c in _CAT]
)

# The cleaned subscriber table as a common table expression named ``cleaned``.
CLEANED_CTE = f"""cleaned AS (
  SELECT
    {_CLEAN_SELECT}
  FROM subscribers
  WHERE {_HAS_DATA}
)"""

CLEAN_TABLE_SQL = f"WITH {CLEANED_CTE}\nSELECT * FROM cleaned"

COERCE_NUMERIC_SQL = f"SELECT customerID, TotalCharges AS TotalCharges_raw, {_number('TotalCharges')} AS TotalCharges FROM subscribers"

CHURN_RATE_BY_CONTRACT_SQL = f"""WITH {CLEANED_CTE}
SELECT Contract, CAST(count(Churn) AS BIGINT) AS rows_with_target,
       CASE WHEN count(Churn) > 0 THEN CAST(100.0 * count_if(Churn = 'Yes') AS DOUBLE) / count(Churn) END AS share
FROM cleaned GROUP BY Contract
ORDER BY share DESC NULLS LAST, Contract ASC NULLS LAST"""

TARGET_RATE_BY_SQL = f"""WITH {CLEANED_CTE}
SELECT PaymentMethod AS value, CAST(count(Churn) AS BIGINT) AS rows_with_target,
       CAST(100.0 * count_if(Churn = 'Yes') AS DOUBLE) / count(Churn) AS share
FROM cleaned GROUP BY PaymentMethod HAVING count(Churn) > 0
ORDER BY share DESC, value ASC NULLS LAST LIMIT 12"""

_UNPIVOT_CAT = "\n  UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value, Churn FROM cleaned" for c in _CAT)

TARGET_RATE_REPORT_SQL = f"""WITH {CLEANED_CTE}, long AS (
  {_UNPIVOT_CAT}
)
SELECT column_name AS "column", value, CAST(count(Churn) AS BIGINT) AS rows_with_target,
       CAST(100.0 * count_if(Churn = 'Yes') AS DOUBLE) / count(Churn) AS share
FROM long GROUP BY column_name, value HAVING count(Churn) > 0"""

MUTUAL_INFORMATION_SQL = f"""WITH {CLEANED_CTE}, long AS (
  {_UNPIVOT_CAT}
), joint AS (
  SELECT column_name, value, Churn, CAST(count(*) AS DOUBLE) AS cxt FROM long WHERE Churn IS NOT NULL
  GROUP BY column_name, value, Churn
), terms AS (
  SELECT column_name, cxt,
         sum(cxt) OVER (PARTITION BY column_name, value) AS cx,
         sum(cxt) OVER (PARTITION BY column_name, Churn) AS ct,
         sum(cxt) OVER (PARTITION BY column_name) AS n
  FROM joint
)
SELECT column_name AS "column", sum(cxt / n * ln(cxt * n / (cx * ct))) AS mi
FROM terms GROUP BY column_name ORDER BY mi DESC, "column" ASC"""

_NULL_UNION = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if({c} IS NULL) AS BIGINT) AS nulls FROM cleaned"
    for c in _DATA
)

NULL_PROFILE_SQL = f"""WITH {CLEANED_CTE}, counts AS (
  {_NULL_UNION}
)
SELECT column_name AS "column", nulls, CAST(nulls AS DOUBLE) / rows AS rate
FROM counts WHERE nulls > 0 ORDER BY nulls DESC, "column" ASC"""

_DISTINCT_UNION = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM cleaned" for c in _DATA
)

DISTINCT_COUNTS_SQL = f"WITH {CLEANED_CTE}\n{_DISTINCT_UNION}"

_TYPES = {"SeniorCitizen": "int", "tenure": "bigint", "MonthlyCharges": "double", "TotalCharges": "double"}
_OVERVIEW_UNION = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{_TYPES.get(c, 'string')}' AS data_type, "
    f"'{'numeric' if c in _NUM else ('target' if c == telco.TARGET else 'categorical')}' AS role, "
    f"CAST(count(*) AS BIGINT) AS rows, CAST(count({c}) AS BIGINT) AS non_null FROM cleaned"
    for c in _DATA
)

TABLE_OVERVIEW_SQL = f"WITH {CLEANED_CTE}\n{_OVERVIEW_UNION}"

TARGET_DISTRIBUTION_SQL = f"""WITH {CLEANED_CTE}
SELECT Churn AS value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM cleaned GROUP BY Churn ORDER BY rows DESC, value ASC NULLS LAST"""

UNMAPPED_LABEL_ROWS_SQL = f"""WITH {CLEANED_CTE}
SELECT Churn AS value, CAST(count(*) AS BIGINT) AS rows FROM cleaned
WHERE Churn IS NULL OR lower(Churn) NOT IN ('yes', 'true', '1', 'no', 'false', '0')
GROUP BY Churn ORDER BY rows DESC, value ASC NULLS LAST"""

BINARIZE_LABEL_SQL = f"""WITH {CLEANED_CTE}
SELECT {", ".join(_NUM)}, source_file, ingested_at, {", ".join(_CAT)},
       CAST(CASE WHEN lower(Churn) IN ('yes', 'true', '1') THEN 1 ELSE 0 END AS INTEGER) AS label
FROM cleaned WHERE lower(Churn) IN ('yes', 'true', '1', 'no', 'false', '0')"""

_CORR_UNION = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(regr_count(y, {c}) AS BIGINT) AS pairs, "
    f"CASE WHEN regr_count(y, {c}) >= 2 AND regr_sxx(y, {c}) * regr_syy(y, {c}) > 0 "
    f"THEN regr_sxy(y, {c}) / sqrt(regr_sxx(y, {c}) * regr_syy(y, {c})) END AS r FROM yx"
    for c in _NUM
)

TARGET_CORRELATION_SQL = f"""WITH {CLEANED_CTE}, yx AS (
  SELECT CASE WHEN Churn = 'Yes' THEN 1.0 WHEN Churn = 'No' THEN 0.0 END::DOUBLE AS y,
         {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUM)} FROM cleaned
), r AS (
  {_CORR_UNION}
)
SELECT * FROM r ORDER BY r DESC NULLS LAST, "column" ASC"""

_QUART_UNION = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS pos, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q1, "
    f"quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q3 FROM cleaned"
    for i, c in enumerate(_NUM)
)
_VALUES_UNION = "\n  UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM cleaned" for c in _NUM)

IQR_OUTLIER_COUNTS_SQL = f"""WITH {CLEANED_CTE}, q AS (
  {_QUART_UNION}
), v AS (
  {_VALUES_UNION}
)
SELECT q.column_name AS "column", q.q1, q.q3,
       CAST(CASE WHEN q.q1 IS NULL OR q.q3 - q.q1 = 0 OR NOT isfinite(q.q3 - q.q1) THEN 0
            ELSE count_if(v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) END AS BIGINT) AS outliers
FROM q LEFT JOIN v ON q.column_name = v.column_name
GROUP BY q.column_name, q.q1, q.q3, q.pos ORDER BY q.pos"""

IQR_OUTLIER_COUNTS_UNGUARDED_SQL = f"""WITH {CLEANED_CTE}, q AS (
  {_QUART_UNION}
), v AS (
  {_VALUES_UNION}
)
SELECT q.column_name AS "column",
       CAST(count_if(v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q LEFT JOIN v ON q.column_name = v.column_name
GROUP BY q.column_name, q.pos ORDER BY q.pos"""

NUMERIC_HISTOGRAM_SQL = f"""WITH {CLEANED_CTE}, v AS (
  {_VALUES_UNION}
), s AS (
  SELECT column_name,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM v WHERE v IS NOT NULL GROUP BY column_name
), b AS (
  SELECT s.column_name, s.lo, (s.hi - s.lo) / 30 AS w, v.v FROM s JOIN v ON s.column_name = v.column_name
  WHERE v.v IS NOT NULL
), binned AS (
  SELECT column_name,
         least(greatest(CASE WHEN v < lo + floor((v - lo) / w) * w THEN floor((v - lo) / w) - 1
                             WHEN v >= lo + (floor((v - lo) / w) + 1) * w THEN floor((v - lo) / w) + 1
                             ELSE floor((v - lo) / w) END, 0), 29)::INTEGER AS bin
  FROM b
), grid AS (
  SELECT s.column_name, s.lo, (s.hi - s.lo) / 30 AS w, g.bin::INTEGER AS bin
  FROM s CROSS JOIN range(0, 30) AS g(bin)
)
SELECT grid.column_name AS "column", grid.bin, grid.lo + grid.bin * grid.w AS bin_lo,
       grid.lo + (grid.bin + 1) * grid.w AS bin_hi, CAST(count(binned.bin) AS BIGINT) AS count
FROM grid LEFT JOIN binned ON grid.column_name = binned.column_name AND grid.bin = binned.bin
GROUP BY grid.column_name, grid.bin, grid.lo, grid.w"""

NULL_DRILLDOWN_SQL = f"""WITH {CLEANED_CTE}
SELECT CAST(tenure AS VARCHAR) AS g_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS rate
FROM cleaned WHERE TotalCharges IS NULL GROUP BY tenure ORDER BY tenure ASC NULLS LAST"""

_PADDED = " + ".join(f"CASE WHEN {c} <> {_trim(c)} THEN 1 ELSE 0 END" for c in _CAT + [telco.TARGET])
_RAW_HAS_DATA = _HAS_DATA

PROFILE_BY_SOURCE_FILE_SQL = f"""SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if(NOT ({_RAW_HAS_DATA})) AS BIGINT) AS empty_rows,
  CAST(count_if(({_RAW_HAS_DATA}) AND {_number('TotalCharges')} IS NULL) AS BIGINT) AS null_total_charges,
  CAST(count_if(({_RAW_HAS_DATA}) AND (Churn IS NULL OR lower({_trim('Churn')}) NOT IN ('yes', 'true', '1', 'no', 'false', '0'))) AS BIGINT) AS unmapped_target,
  CAST(sum(coalesce({_PADDED}, 0)) AS BIGINT) AS padded_values,
  min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM subscribers GROUP BY source_file"""

CHURN_RATE_BY_TENURE_BAND_SQL = f"""WITH {CLEANED_CTE}, banded AS (
  SELECT CASE WHEN tenure IS NULL THEN NULL
              WHEN tenure < 0 OR tenure > 72 THEN 'invalid'
              ELSE CAST(greatest(ceil(tenure / 12), 1) * 12 - CASE WHEN greatest(ceil(tenure / 12), 1) = 1 THEN 12 ELSE 11 END AS BIGINT)
                   || '-' || CAST(greatest(ceil(tenure / 12), 1) * 12 AS BIGINT) END AS tenure_band,
         CASE WHEN tenure IS NULL THEN 1073741824 WHEN tenure < 0 OR tenure > 72 THEN 536870912
              ELSE greatest(ceil(tenure / 12), 1) * 12 END AS o,
         Churn
  FROM cleaned
)
SELECT tenure_band, CAST(count(Churn) AS BIGINT) AS rows_with_target,
       CASE WHEN count(Churn) > 0 THEN CAST(100.0 * count_if(Churn = 'Yes') AS DOUBLE) / count(Churn) END AS share
FROM banded GROUP BY tenure_band, o ORDER BY o"""
