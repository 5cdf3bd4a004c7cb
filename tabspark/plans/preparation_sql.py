"""Reference SQL (DuckDB dialect) for the preparation jobs, fitted on all labelled rows."""

from tabspark.plans.subscriber_sql import CLEANED_CTE
from tabspark.sources import telco

_CAT = list(telco.CATEGORICAL_COLUMNS)
_NUM = list(telco.NUMERIC_COLUMNS)

LABELLED_CTE = f"""{CLEANED_CTE}, labelled AS (
  SELECT *, CAST(CASE WHEN lower(Churn) IN ('yes', 'true', '1') THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM cleaned WHERE lower(Churn) IN ('yes', 'true', '1', 'no', 'false', '0')
)"""

_MEDIANS = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS pos, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS fill, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS filled FROM labelled"
    for i, c in enumerate(_NUM)
)

IMPUTE_MEDIAN_SQL = f"""WITH {LABELLED_CTE}, m AS (
  {_MEDIANS}
)
SELECT column_name AS "column", fill, filled FROM m WHERE fill IS NOT NULL ORDER BY pos"""

_CAT_LONG = "\n  UNION ALL ".join(f"SELECT '{c}' AS column_name, {i} AS pos, {c} AS value FROM labelled" for i, c in enumerate(_CAT))

IMPUTE_MOST_FREQUENT_SQL = f"""WITH {LABELLED_CTE}, long AS (
  {_CAT_LONG}
), counts AS (
  SELECT column_name, pos, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
), best AS (
  SELECT column_name, pos, value FROM counts
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) = 1
), nulls AS (
  SELECT column_name, CAST(count_if(value IS NULL) AS BIGINT) AS filled FROM long GROUP BY column_name
)
SELECT best.column_name AS "column", best.value AS fill, nulls.filled FROM best JOIN nulls USING (column_name) ORDER BY pos"""

_MODES = f"""long AS (
  {_CAT_LONG}
), counts AS (
  SELECT column_name, pos, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
), best AS (
  SELECT column_name, value AS mode FROM counts
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) = 1
)"""

ONE_HOT_ENCODE_SQL = f"""WITH {LABELLED_CTE}, {_MODES}, imputed AS (
  SELECT long.column_name, long.pos, coalesce(long.value, best.mode) AS category FROM long JOIN best USING (column_name)
)
SELECT column_name AS "column", category, column_name || '_' || category AS feature_name, CAST(count(*) AS BIGINT) AS fit_rows
FROM imputed GROUP BY column_name, pos, category ORDER BY pos, category"""

_SCALES = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS pos, "
    f"stddev_pop(coalesce(CAST({c} AS DOUBLE), (SELECT quantile_cont(CAST({c} AS DOUBLE), 0.5) FROM labelled))) AS s FROM labelled"
    for i, c in enumerate(_NUM)
)

SCALE_NUMERIC_SQL = f"""WITH {LABELLED_CTE}, s AS (
  {_SCALES}
)
SELECT column_name AS "column", CASE WHEN s IS NULL OR s = 0 THEN 1.0 ELSE s END AS scale FROM s ORDER BY pos"""

PREPARE_DATASET_SQL = f"""WITH {LABELLED_CTE}, c AS (
  SELECT label, count(*)::BIGINT AS n_c FROM labelled GROUP BY label
), tot AS (
  SELECT sum(n_c) AS n, CAST(ceil((0.2::DOUBLE + 0.1::DOUBLE) * sum(n_c)) AS BIGINT) AS holdout FROM c
), sizes AS (
  SELECT n, holdout, CAST(ceil((1 - 0.1::DOUBLE / (0.2::DOUBLE + 0.1::DOUBLE)) * holdout) AS BIGINT) AS test_rows FROM tot
), train_share AS (
  SELECT c.label, c.n_c, c.n_c::DOUBLE / sizes.n * (sizes.n - sizes.holdout) AS cont, sizes.n - sizes.holdout AS draws FROM c, sizes
), train_q AS (
  SELECT label, n_c, CAST(floor(cont) AS BIGINT)
         + CASE WHEN row_number() OVER (ORDER BY cont - floor(cont) DESC, label ASC)
                     <= draws - sum(CAST(floor(cont) AS BIGINT)) OVER () THEN 1 ELSE 0 END AS train_c
  FROM train_share
), val_share AS (
  SELECT t.label, t.n_c - t.train_c AS hold_c,
         (t.n_c - t.train_c)::DOUBLE / sizes.holdout * (sizes.holdout - sizes.test_rows) AS cont,
         sizes.holdout - sizes.test_rows AS draws, t.train_c
  FROM train_q t, sizes
), q AS (
  SELECT label, train_c, hold_c, CAST(floor(cont) AS BIGINT)
         + CASE WHEN row_number() OVER (ORDER BY cont - floor(cont) DESC, label ASC)
                     <= draws - sum(CAST(floor(cont) AS BIGINT)) OVER () THEN 1 ELSE 0 END AS val_c
  FROM val_share
)
SELECT 'train' AS split, label, train_c AS rows FROM q
UNION ALL SELECT 'val', label, val_c FROM q
UNION ALL SELECT 'test', label, hold_c - val_c FROM q"""
