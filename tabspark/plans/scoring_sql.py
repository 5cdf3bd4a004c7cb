"""Reference SQL (DuckDB dialect) for the scoring-output reports, used to test them.

Areas are stated by their definitions (pairwise counts, per-positive
precision) rather than by the score-table shortcut the reports use.
"""


def _pairs(where: str, labelled: bool = True) -> str:
    cond = f"{where} AND proba IS NOT NULL" + (" AND label IS NOT NULL" if labelled else "")
    return f"""pairs AS (
  SELECT * FROM scored_rows WHERE {cond}
  QUALIFY row_number() OVER (PARTITION BY run_id, row_id
                             ORDER BY scored_at, proba, label NULLS FIRST, split) = 1
)"""


_RUN1_TEST = "run_id = 1 AND split = 'test'"
_RUN1_VAL = "run_id = 1 AND split = 'val'"

CONFUSION_MATRIX_SQL = f"""WITH {_pairs(_RUN1_TEST)}
SELECT CAST(count_if(label = 0 AND proba < 0.5) AS BIGINT) AS tn,
       CAST(count_if(label = 0 AND proba >= 0.5) AS BIGINT) AS fp,
       CAST(count_if(label = 1 AND proba < 0.5) AS BIGINT) AS fn,
       CAST(count_if(label = 1 AND proba >= 0.5) AS BIGINT) AS tp
FROM pairs"""

BINARY_METRICS_SQL = f"""WITH {_pairs(_RUN1_TEST)}, c AS (
  SELECT count_if(label = 0 AND proba < 0.5)::DOUBLE AS tn, count_if(label = 0 AND proba >= 0.5)::DOUBLE AS fp,
         count_if(label = 1 AND proba < 0.5)::DOUBLE AS fn, count_if(label = 1 AND proba >= 0.5)::DOUBLE AS tp
  FROM pairs)
SELECT CAST(tn + fp + fn + tp AS BIGINT) AS rows,
       CASE WHEN tn + fp + fn + tp = 0 THEN 0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

ROC_AUC_SQL = f"""WITH {_pairs(_RUN1_TEST)}, pos AS (SELECT proba FROM pairs WHERE label = 1),
neg AS (SELECT proba FROM pairs WHERE label = 0),
cnt AS (SELECT (SELECT count(*) FROM pos) AS P, (SELECT count(*) FROM neg) AS N),
wins AS (SELECT sum(CASE WHEN pos.proba > neg.proba THEN 1.0 WHEN pos.proba = neg.proba THEN 0.5 ELSE 0.0 END) AS w
         FROM pos, neg)
SELECT CAST(P AS BIGINT) AS positives, CAST(N AS BIGINT) AS negatives,
       CASE WHEN P > 0 AND N > 0 THEN w / (P::DOUBLE * N) END AS roc_auc
FROM cnt, wins"""

AVERAGE_PRECISION_SQL = f"""WITH {_pairs(_RUN1_TEST)}, ranked AS (
  SELECT label,
         count_if(label = 1) OVER (ORDER BY proba DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp_at,
         count(*) OVER (ORDER BY proba DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS all_at
  FROM pairs)
SELECT CAST(count_if(label = 1) AS BIGINT) AS positives,
       CASE WHEN count_if(label = 1) > 0 THEN sum(CASE WHEN label = 1 THEN tp_at::DOUBLE / all_at END) / count_if(label = 1) END
         AS average_precision
FROM ranked"""


def _score_table(where: str) -> str:
    return f"""{_pairs(where)}, st AS (
  SELECT proba AS score, count_if(label = 1) AS p, count_if(label = 0) AS n FROM pairs GROUP BY proba
), cum AS (
  SELECT score, p, n,
         sum(p) OVER (ORDER BY score DESC) AS tp, sum(n) OVER (ORDER BY score DESC) AS fp,
         (SELECT sum(p) FROM st) AS tot_p, (SELECT sum(n) FROM st) AS tot_n,
         lead(score) OVER (ORDER BY score DESC) AS next_score,
         lead(p) OVER (ORDER BY score DESC) AS next_p, lead(n) OVER (ORDER BY score DESC) AS next_n,
         row_number() OVER (ORDER BY score DESC) AS rk
  FROM st
)"""


ROC_CURVE_SQL = f"""WITH {_score_table(_RUN1_TEST)}, kept AS (
  SELECT * FROM cum WHERE rk = 1 OR next_score IS NULL OR p <> next_p OR n <> next_n
)
SELECT 1 AS step, CAST(NULL AS DOUBLE) AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY score DESC) + 1 AS INTEGER), score, fp::DOUBLE / tot_n, tp::DOUBLE / tot_p FROM kept"""


def _pr_rows(where: str, wanted: str = "rk = 1 OR tp - p < tot_p") -> str:
    return f"""{_score_table(where)}, kept AS (
  SELECT * FROM cum WHERE {wanted}
), numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score ASC) AS INTEGER) AS step, count(*) OVER () AS K,
         lag(score) OVER (ORDER BY score ASC) AS lower FROM kept
), curve AS (
  SELECT step, score AS threshold, tp::DOUBLE / (tp + fp) AS precision, CASE WHEN tot_p > 0 THEN tp::DOUBLE / tot_p ELSE 1 END AS recall,
         tot_p::DOUBLE / (tot_p + tot_n) AS baseline, coalesce(lower, 0.0) AS shifted FROM numbered
  UNION ALL
  SELECT CAST(max(K) + 1 AS INTEGER), NULL, 1.0, 0.0, max(tot_p::DOUBLE / (tot_p + tot_n)), max(score) FROM numbered
)"""


PR_CURVE_SQL = f"""WITH {_pr_rows(_RUN1_TEST)}
SELECT step, threshold, precision, recall, baseline FROM curve"""

THRESHOLD_SWEEP_SQL = f"""WITH {_pr_rows(_RUN1_VAL)}
SELECT step, threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-12) AS f1 FROM curve"""

THRESHOLD_SWEEP_SHIFTED_SQL = f"""WITH {_pr_rows(_RUN1_VAL, "true")}
SELECT step, shifted AS threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-12) AS f1 FROM curve"""

BEST_THRESHOLD_SQL = f"""WITH {_pr_rows(_RUN1_VAL)}
SELECT threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-12) AS f1 FROM curve
WHERE threshold IS NOT NULL ORDER BY f1 DESC, threshold ASC LIMIT 1"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_pairs(_RUN1_TEST)}, c AS (
  SELECT count_if(label = 0 AND proba < 0.5)::DOUBLE AS tn, count_if(label = 0 AND proba >= 0.5)::DOUBLE AS fp,
         count_if(label = 1 AND proba < 0.5)::DOUBLE AS fn, count_if(label = 1 AND proba >= 0.5)::DOUBLE AS tp
  FROM pairs
), k AS (
  SELECT *, tn + fp + fn + tp AS rows, tn + fp AS s0, tp + fn AS s1,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
    CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM c
)
SELECT '0' AS name, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM k
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM k
UNION ALL SELECT 'accuracy', (tp + tn) / rows, (tp + tn) / rows, (tp + tn) / rows, CAST(rows AS BIGINT) FROM k
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(rows AS BIGINT) FROM k
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / rows, (r0 * s0 + r1 * s1) / rows, (f0 * s0 + f1 * s1) / rows,
                 CAST(rows AS BIGINT) FROM k"""

METRICS_BY_RUN_SQL = f"""WITH {_pairs("TRUE")}, t AS (
  SELECT p.*, coalesce(r.threshold, 0.5) AS t FROM pairs p LEFT JOIN scoring_runs r USING (run_id)
), ranked AS (
  SELECT run_id, label, proba, t,
    count_if(label = 1) OVER (PARTITION BY run_id ORDER BY proba DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp_at,
    count(*) OVER (PARTITION BY run_id ORDER BY proba DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS all_at
  FROM t
), mw AS (
  SELECT run_id,
    sum(CASE WHEN label = 0 THEN pos_above + pos_tied / 2.0 END) AS w
  FROM (
    SELECT run_id, label, proba,
      count_if(label = 1) OVER (PARTITION BY run_id ORDER BY proba DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        - count_if(label = 1) OVER (PARTITION BY run_id, proba) AS pos_above,
      count_if(label = 1) OVER (PARTITION BY run_id, proba) AS pos_tied
    FROM t) GROUP BY run_id
)
SELECT r.run_id, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(label = 1) AS BIGINT) AS positives,
  CASE WHEN count_if(label = 1) > 0 AND count_if(label = 0) > 0
       THEN max(mw.w) / (count_if(label = 1)::DOUBLE * count_if(label = 0)) END AS roc_auc,
  CASE WHEN count_if(label = 1) > 0 THEN sum(CASE WHEN label = 1 THEN tp_at::DOUBLE / all_at END) / count_if(label = 1) END AS pr_auc,
  CASE WHEN 2 * count_if(label = 1 AND proba >= t) + count_if(label = 0 AND proba >= t) + count_if(label = 1 AND proba < t) = 0
       THEN 0.0
       ELSE 2.0 * count_if(label = 1 AND proba >= t)
            / (2 * count_if(label = 1 AND proba >= t) + count_if(label = 0 AND proba >= t) + count_if(label = 1 AND proba < t)) END AS f1
FROM ranked r JOIN mw USING (run_id) GROUP BY r.run_id"""

SCORE_HISTOGRAM_BY_RUN_SQL = f"""WITH {_pairs("TRUE", labelled=False)}
SELECT run_id, CAST(least(floor(proba * 20), 19) AS INTEGER) AS bin,
       coalesce(CAST(label AS VARCHAR), 'unlabelled') AS label_state, CAST(count(*) AS BIGINT) AS rows
FROM pairs GROUP BY ALL"""

RETRIED_SCORE_ROWS_SQL = """WITH per_pair AS (
  SELECT run_id, row_id, count(*) AS c, count(DISTINCT (proba, label, split)) AS versions
  FROM scored_rows GROUP BY run_id, row_id HAVING count(*) > 1
)
SELECT p.run_id, r.attempts, CAST(count(*) AS BIGINT) AS repeated_pairs, CAST(sum(c - 1) AS BIGINT) AS extra_rows,
       CAST(count_if(versions > 1) AS BIGINT) AS conflicting_pairs
FROM per_pair p LEFT JOIN scoring_runs r USING (run_id) GROUP BY p.run_id, r.attempts"""

TOP_ROWS_SQL = f"""WITH {_pairs("run_id = 1", labelled=False)}
SELECT CAST(row_number() OVER (ORDER BY proba DESC, row_id ASC) AS INTEGER) AS position, row_id, proba, label
FROM pairs ORDER BY proba DESC, row_id ASC LIMIT 10"""

APPLY_THRESHOLD_SQL = """SELECT s.run_id, s.row_id, s.proba, coalesce(r.threshold, 0.5) AS threshold,
       CAST(CASE WHEN s.proba IS NULL THEN NULL WHEN s.proba >= coalesce(r.threshold, 0.5) THEN 1 ELSE 0 END AS INTEGER) AS pred
FROM scored_rows s LEFT JOIN scoring_runs r USING (run_id)"""

SCORE_DRIFT_BY_RUN_SQL = f"""WITH {_pairs("TRUE", labelled=False)}, binned AS (
  SELECT run_id, CAST(least(greatest(floor(proba * 20), 0), 19) AS INTEGER) AS bin, count(*) AS rows FROM pairs GROUP BY ALL
), grid AS (
  SELECT r.run_id, g.bin::INTEGER AS bin FROM (SELECT DISTINCT run_id FROM binned) r CROSS JOIN range(0, 20) AS g(bin)
), full_grid AS (
  SELECT grid.run_id, grid.bin, coalesce(binned.rows, 0) AS rows FROM grid LEFT JOIN binned USING (run_id, bin)
), shares AS (
  SELECT run_id, bin, sum(rows) OVER (PARTITION BY run_id) AS total,
         (rows + 0.5) / (sum(rows) OVER (PARTITION BY run_id) + 0.5 * 20) AS share FROM full_grid
), base AS (SELECT bin, share AS base FROM shares WHERE run_id = 1)
SELECT run_id, CAST(max(total) AS BIGINT) AS rows, sum((share - base) * ln(share / base)) AS psi
FROM shares JOIN base USING (bin) GROUP BY run_id"""

CALIBRATION_BY_RUN_SQL = f"""WITH {_pairs("TRUE")}
SELECT run_id, CAST(least(greatest(floor(proba * 10), 0), 9) AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS rows,
       avg(proba) AS mean_proba, avg(CAST(label AS DOUBLE)) AS positive_rate
FROM pairs GROUP BY ALL"""
