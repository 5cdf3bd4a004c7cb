"""Reference SQL (DuckDB dialect) for the processed-feature and scoring jobs, used to test them."""

_F = [f"f{i}" for i in range(24)]
_MODEL2 = [f for f in _F if f not in ("f5", "f11", "f17", "f22")]

# Stored models as one row each, a column per term (absent terms are null).
_WIDE = """w AS (
  PIVOT (SELECT model_id, term, coefficient FROM model_weights) ON term USING first(coefficient) GROUP BY model_id
)"""


def _margin(f: str = "f", w: str = "w") -> str:
    parts = " + ".join(f"CASE WHEN {w}.{c} IS NULL THEN 0.0 ELSE {w}.{c} * {f}.{c} END" for c in _F)
    return f"(coalesce({w}.intercept, 0.0) + {parts})"


def _proba(f: str = "f", w: str = "w") -> str:
    m = _margin(f, w)
    return f"CASE WHEN {m} IS NULL OR isnan({m}) THEN NULL ELSE 1.0 / (1.0 + exp(-{m})) END"


ENFORCE_FEATURE_CONTRACT_SQL = f"SELECT row_id, {', '.join(_MODEL2)} FROM feature_rows"

PREDICT_PROBA_SQL = f"""WITH {_WIDE}
SELECT w.model_id, f.row_id, {_proba()} AS proba FROM feature_rows f CROSS JOIN w"""

BATCH_SCORE_SQL = f"""WITH {_WIDE}, r AS (SELECT * FROM scoring_runs WHERE run_id = 1), s AS (
  SELECT f.row_id, {_proba()} AS proba, coalesce(r.threshold, 0.5) AS t
  FROM feature_rows f CROSS JOIN r JOIN w ON w.model_id = r.model_id
)
SELECT row_id, proba, CAST(proba >= t AS INTEGER) AS pred FROM s WHERE proba IS NOT NULL"""

SCORE_AND_EVALUATE_SQL = f"""WITH {_WIDE}, f AS (
  SELECT * FROM feature_rows WHERE split IN ('train', 'val', 'test')
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY split) = 1
), s AS (
  SELECT f.split, f.row_id, CAST(f.label AS INTEGER) AS label, {_proba()} AS proba
  FROM f CROSS JOIN (SELECT * FROM w WHERE model_id = 1) w
), ok AS (SELECT * FROM s WHERE proba IS NOT NULL),
pw AS (
  SELECT a.split, sum(CASE WHEN a.proba > b.proba THEN 1.0 WHEN a.proba = b.proba THEN 0.5 ELSE 0.0 END) AS w
  FROM ok a JOIN ok b ON a.split = b.split AND a.label = 1 AND b.label = 0 GROUP BY a.split
), ap AS (
  SELECT split, label,
    count_if(label = 1) OVER (PARTITION BY split ORDER BY proba DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp_at,
    count_if(label IS NOT NULL) OVER (PARTITION BY split ORDER BY proba DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS all_at
  FROM ok
)
SELECT ap.split, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(label = 1) AS BIGINT) AS positives,
  CASE WHEN count_if(label = 1) > 0 AND count_if(label = 0) > 0
       THEN max(pw.w) / (count_if(label = 1)::DOUBLE * count_if(label = 0)) END AS roc_auc,
  CASE WHEN count_if(label = 1) > 0 THEN sum(CASE WHEN label = 1 THEN tp_at::DOUBLE / all_at END) / count_if(label = 1) END AS pr_auc
FROM ap LEFT JOIN pw USING (split) GROUP BY ap.split"""

CLASS_WEIGHTS_SQL = """WITH c AS (
  SELECT CAST(label AS INTEGER) AS label, count(*) AS rows FROM feature_rows
  WHERE split = 'train' AND label IS NOT NULL GROUP BY 1
)
SELECT label, CAST(rows AS BIGINT) AS rows,
       CASE WHEN (SELECT count(*) FROM c) = 1 THEN 1.0
            ELSE (SELECT sum(rows) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * rows) END AS weight
FROM c"""

ATTACH_WEIGHTS_SQL = f"""WITH t AS (SELECT row_id, CAST(label AS INTEGER) AS label FROM feature_rows WHERE split = 'train'),
c AS (SELECT label, count(*) AS rows FROM t WHERE label IS NOT NULL GROUP BY label)
SELECT t.row_id, t.label, (SELECT sum(rows) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * c.rows) AS weight
FROM t LEFT JOIN c USING (label)"""

LOAD_PROCESSED_SPLIT_SQL = f"""SELECT row_id, split, {', '.join(_F)}, CAST(label AS INTEGER) AS label
FROM feature_rows WHERE split = 'train'"""

VALIDATE_BINARY_LABEL_SQL = """SELECT split, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(label IS NULL OR isnan(label) OR label NOT IN (0.0, 1.0)) AS BIGINT) AS invalid,
       count_if(label IS NULL OR isnan(label) OR label NOT IN (0.0, 1.0)) = 0 AS ok
FROM feature_rows WHERE split IN ('train', 'val', 'test') GROUP BY split"""

WRITE_SPLITS_SQL = """SELECT split, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(label = 1) AS BIGINT) AS positives,
       CAST(count(DISTINCT row_id) AS BIGINT) AS distinct_row_ids
FROM feature_rows WHERE split IN ('train', 'val', 'test') GROUP BY split"""

_FIRST_SCORED = """pairs AS (
  SELECT * FROM scored_rows WHERE proba IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY scored_at, proba, label NULLS FIRST, split) = 1
)"""

RESCORE_RUNS_SQL = f"""WITH {_WIDE}, {_FIRST_SCORED}, f AS (
  SELECT * FROM feature_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY split) = 1
), j AS (
  SELECT p.run_id, r.model_id, p.proba, f.row_id AS frow, {_proba()} AS expected
  FROM pairs p JOIN scoring_runs r USING (run_id) LEFT JOIN f ON f.row_id = p.row_id JOIN w ON w.model_id = r.model_id
), agg AS (
  SELECT run_id, model_id, count(*) AS rows, count_if(frow IS NULL OR expected IS NULL) AS missing_features,
         count_if(frow IS NOT NULL AND expected IS NOT NULL AND abs(proba - expected) > 0.00005) AS mismatched
  FROM j GROUP BY run_id, model_id
)
SELECT r.run_id, r.model_id, CAST(coalesce(rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(missing_features, 0) AS BIGINT) AS missing_features, CAST(coalesce(mismatched, 0) AS BIGINT) AS mismatched
FROM scoring_runs r LEFT JOIN agg USING (run_id, model_id)"""

WRITE_PREDICTIONS_SQL = f"""WITH {_FIRST_SCORED}
SELECT p.run_id, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(p.proba >= coalesce(r.threshold, 0.5)) AS BIGINT) AS positives
FROM pairs p JOIN scoring_runs r USING (run_id) GROUP BY p.run_id"""

_FEATURE_LONG = "\n  UNION ALL ".join(f"SELECT split, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM feature_rows" for c in _F)

FEATURE_DRIFT_BY_SPLIT_SQL = f"""WITH long AS (
  {_FEATURE_LONG}
), vals AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
ranges AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM vals WHERE split = 'train' GROUP BY feature),
binned AS (
  SELECT v.feature, v.split,
         CAST(CASE WHEN r.hi > r.lo THEN least(greatest(floor((v.value - r.lo) / ((r.hi - r.lo) / 10)), 0), 9) ELSE 0 END AS INTEGER) AS bin,
         count(*) AS rows
  FROM vals v JOIN ranges r USING (feature) GROUP BY ALL
), grid AS (
  SELECT k.feature, k.split, g.bin::INTEGER AS bin FROM (SELECT DISTINCT feature, split FROM binned) k CROSS JOIN range(0, 10) AS g(bin)
), full_grid AS (
  SELECT grid.feature, grid.split, grid.bin, coalesce(binned.rows, 0) AS rows FROM grid LEFT JOIN binned USING (feature, split, bin)
), shares AS (
  SELECT feature, split, bin, sum(rows) OVER (PARTITION BY feature, split) AS total,
         (rows + 0.5) / (sum(rows) OVER (PARTITION BY feature, split) + 0.5 * 10) AS share FROM full_grid
), base AS (SELECT feature, bin, share AS base FROM shares WHERE split = 'train')
SELECT s.feature, s.split, CAST(max(s.total) AS BIGINT) AS rows, sum((s.share - b.base) * ln(s.share / b.base)) AS psi
FROM shares s JOIN base b USING (feature, bin) WHERE s.split <> 'train' GROUP BY s.feature, s.split"""
