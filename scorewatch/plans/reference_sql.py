"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the monitored tables as views named after them. The tests run
the statements with DuckDB and compare their rows with the Spark jobs' rows.
"""

# One row per pred_id (first logged line) and its winning label.
_LOG_AND_LABELS = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), lab AS (
  SELECT pred_id, label FROM outcomes WHERE label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY observed_at DESC, outcome_id DESC) = 1
), sides AS (
  SELECT 'reference' AS side, prob, label FROM reference_rows
  UNION ALL
  SELECT 'current' AS side, l.prob, b.label FROM log l JOIN lab b USING (pred_id)
), scored AS (
  SELECT side, prob, label FROM sides WHERE prob IS NOT NULL AND NOT isnan(prob)
)"""

CONFUSION_MATRIX_SQL = _LOG_AND_LABELS + """
, grid AS (
  SELECT * FROM (VALUES ('reference'), ('current')) s(side), (VALUES (0), (1)) a(actual),
                (VALUES (0), (1)) p(predicted)
), cells AS (
  SELECT side, label AS actual, CASE WHEN prob >= 0.40 THEN 1 ELSE 0 END AS predicted FROM scored
)
SELECT g.side AS side, CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
       CAST(count(c.side) AS BIGINT) AS n
FROM grid g LEFT JOIN cells c ON c.side = g.side AND c.actual = g.actual AND c.predicted = g.predicted
GROUP BY g.side, g.actual, g.predicted
"""

CLASSIFICATION_METRICS_SQL = _LOG_AND_LABELS + """
, c AS (
  SELECT side, count(*) AS n,
         count(*) FILTER (WHERE prob >= 0.40 AND label = 1) AS tp,
         count(*) FILTER (WHERE prob >= 0.40 AND label = 0) AS fp,
         count(*) FILTER (WHERE prob < 0.40 AND label = 0) AS tn,
         count(*) FILTER (WHERE prob < 0.40 AND label = 1) AS fn,
         avg(-(label * ln(least(greatest(prob, 1e-15), 1 - 1e-15))
               + (1 - label) * ln(1 - least(greatest(prob, 1e-15), 1 - 1e-15)))) AS log_loss
  FROM scored GROUP BY side
), r AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c
)
SELECT side, CAST(n AS BIGINT) AS n, (tp + tn) / n AS accuracy, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS tnr,
       CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr,
       CASE WHEN fn + tp > 0 THEN fn / (fn + tp) END AS fnr, log_loss
FROM r
"""

ROC_AUC_SQL = _LOG_AND_LABELS + """
, m AS (
  SELECT side, prob, CAST(sum(label) AS DOUBLE) AS p, CAST(sum(1 - label) AS DOUBLE) AS q
  FROM scored GROUP BY side, prob
), c AS (
  SELECT *, coalesce(sum(q) OVER (PARTITION BY side ORDER BY prob
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM m
), a AS (
  SELECT side, sum(p * (below + q / 2)) AS t, sum(p) AS sp, sum(q) AS sq FROM c GROUP BY side
)
SELECT s.side AS side, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE s.label = 1) AS BIGINT) AS n_positive,
       CASE WHEN any_value(a.sp) > 0 AND any_value(a.sq) > 0
            THEN any_value(a.t) / (any_value(a.sp) * any_value(a.sq)) END AS auc
FROM scored s JOIN a USING (side) GROUP BY s.side
"""

MISSING_VALUES_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), sides AS (
  SELECT 'reference' AS side, age, limit_bal, pay_delay, bill_amt, pay_amt, education, prob FROM reference_rows
  UNION ALL
  SELECT 'current', age, limit_bal, pay_delay, bill_amt, pay_amt, education, prob FROM log
), flags AS (
  SELECT side,
    age IS NULL AS age, (limit_bal IS NULL OR isnan(limit_bal) OR isinf(limit_bal)) AS limit_bal,
    pay_delay IS NULL AS pay_delay, (bill_amt IS NULL OR isnan(bill_amt) OR isinf(bill_amt)) AS bill_amt,
    (pay_amt IS NULL OR isnan(pay_amt) OR isinf(pay_amt)) AS pay_amt, education IS NULL AS education,
    (prob IS NULL OR isnan(prob) OR isinf(prob)) AS prob
  FROM sides
), long AS (
  SELECT side, 'age' AS column_name, age AS miss FROM flags
  UNION ALL SELECT side, 'limit_bal', limit_bal FROM flags
  UNION ALL SELECT side, 'pay_delay', pay_delay FROM flags
  UNION ALL SELECT side, 'bill_amt', bill_amt FROM flags
  UNION ALL SELECT side, 'pay_amt', pay_amt FROM flags
  UNION ALL SELECT side, 'education', education FROM flags
  UNION ALL SELECT side, 'prob', prob FROM flags
  UNION ALL SELECT side, '_any_', (age OR limit_bal OR pay_delay OR bill_amt OR pay_amt OR education OR prob)
  FROM flags
)
SELECT side, column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE miss) AS BIGINT) AS n_missing,
       count(*) FILTER (WHERE miss) / count(*) AS share
FROM long GROUP BY side, column_name
"""

SCORE_SUMMARY_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), sides AS (
  SELECT 'reference' AS side, 'reference' AS model_version, prob FROM reference_rows
  UNION ALL
  SELECT 'current', lower(trim(model_version)), prob FROM log
)
SELECT side, model_version, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE prob IS NULL OR isnan(prob)) AS BIGINT) AS n_missing_prob,
       avg(prob) FILTER (WHERE prob IS NOT NULL AND NOT isnan(prob)) AS mean_prob
FROM sides GROUP BY side, model_version
"""

DAILY_BAND_MIX_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), b AS (
  SELECT CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS day, prob,
         CASE WHEN prob IS NULL OR isnan(prob) THEN 'NONE' WHEN prob >= 0.70 THEN 'HIGH'
              WHEN prob >= 0.40 THEN 'MEDIUM' ELSE 'LOW' END AS band
  FROM log
), g AS (
  SELECT day, band, count(*) AS n, avg(prob) FILTER (WHERE band <> 'NONE') AS mean_prob FROM b GROUP BY day, band
)
SELECT day, band, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY day) AS share, mean_prob FROM g
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT pred_id, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS day,
         epoch_us(logged_at) - epoch_us(scored_at) AS us FROM predictions
), s AS (
  SELECT *, CAST(trunc(us / 1000000) AS BIGINT) AS sec FROM d
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY sec) AS rk, count(*) OVER (PARTITION BY day) AS n FROM s
)
SELECT day, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) - count(DISTINCT pred_id) AS BIGINT) AS n_redelivered,
       CAST(count(*) FILTER (WHERE us > 3600000000) AS BIGINT) AS n_late_1h,
       CAST(count(*) FILTER (WHERE us > 86400000000) AS BIGINT) AS n_late_1d,
       max(sec) AS max_delay_seconds,
       min(sec) FILTER (WHERE rk >= (99 * n + 99) // 100) AS p99_delay_seconds
FROM r GROUP BY day
"""

MODEL_REGISTRY_LOOKUP_SQL = """
WITH m AS (
  SELECT * FROM models WHERE status = 'active' ORDER BY trained_at DESC LIMIT 1
)
SELECT model_version, features[i] AS feature, CAST(i AS INTEGER) AS position, means[i] AS mean,
       scales[i] AS scale, coefficients[i] AS coefficient, intercept
FROM m, range(1, len(features) + 1) t(i)
"""

BALANCED_WEIGHTS_SQL = """
SELECT ref_id, label, count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY label)) AS weight
FROM reference_rows
"""

THRESHOLD_PREDICTION_SQL = """
SELECT pred_id, prob,
       CAST(CASE WHEN prob IS NULL OR isnan(prob) THEN NULL WHEN prob >= 0.40 THEN 1 ELSE 0 END AS INTEGER)
         AS prediction
FROM predictions
QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
"""

RANGE_VIOLATIONS_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), sides AS (
  SELECT 'reference' AS side, age, limit_bal, pay_delay, bill_amt, pay_amt, education FROM reference_rows
  UNION ALL
  SELECT 'current', age, limit_bal, pay_delay, bill_amt, pay_amt, education FROM log
), long AS (
  SELECT side, 'age' AS feature, CAST(age AS DOUBLE) AS v FROM sides
  UNION ALL SELECT side, 'limit_bal', limit_bal FROM sides
  UNION ALL SELECT side, 'pay_delay', CAST(pay_delay AS DOUBLE) FROM sides
  UNION ALL SELECT side, 'bill_amt', bill_amt FROM sides
  UNION ALL SELECT side, 'pay_amt', pay_amt FROM sides
  UNION ALL SELECT side, 'education', CAST(education AS DOUBLE) FROM sides
), j AS (
  SELECT l.side, l.feature, l.v,
         CASE WHEN s.lower_closed THEN l.v < s.lower ELSE l.v <= s.lower END AS below,
         CASE WHEN s.upper IS NULL OR isnan(s.upper) THEN false
              WHEN coalesce(s.upper_closed, true) THEN l.v > s.upper ELSE l.v >= s.upper END AS above
  FROM long l JOIN feature_specs s ON s.feature = l.feature
  WHERE l.v IS NOT NULL AND NOT isnan(l.v)
)
SELECT side, feature, CAST(count(*) AS BIGINT) AS n_checked,
       CAST(count(*) FILTER (WHERE below) AS BIGINT) AS n_below,
       CAST(count(*) FILTER (WHERE above) AS BIGINT) AS n_above,
       (count(*) FILTER (WHERE below) + count(*) FILTER (WHERE above)) / count(*) AS share
FROM j GROUP BY side, feature
"""

KS_DRIFT_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), sides AS (
  SELECT 0 AS cur, age, limit_bal, pay_delay, bill_amt, pay_amt, prob FROM reference_rows
  UNION ALL SELECT 1, age, limit_bal, pay_delay, bill_amt, pay_amt, prob FROM log
), long AS (
  SELECT cur, 'age' AS feature, CAST(age AS DOUBLE) AS v FROM sides
  UNION ALL SELECT cur, 'limit_bal', limit_bal FROM sides
  UNION ALL SELECT cur, 'pay_delay', CAST(pay_delay AS DOUBLE) FROM sides
  UNION ALL SELECT cur, 'bill_amt', bill_amt FROM sides
  UNION ALL SELECT cur, 'pay_amt', pay_amt FROM sides
  UNION ALL SELECT cur, 'prob', prob FROM sides
), fin AS (
  SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)
), tot AS (
  SELECT feature, count(*) FILTER (WHERE cur = 0) AS n, count(*) FILTER (WHERE cur = 1) AS m FROM fin GROUP BY feature
), vc AS (
  SELECT feature, v, count(*) FILTER (WHERE cur = 0) AS a, count(*) FILTER (WHERE cur = 1) AS b
  FROM fin GROUP BY feature, v
), cdf AS (
  SELECT vc.feature, sum(a) OVER w / tot.n AS fr, sum(b) OVER w / tot.m AS fc, tot.n, tot.m
  FROM vc JOIN tot USING (feature)
  WINDOW w AS (PARTITION BY vc.feature ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), d AS (
  SELECT feature, max(abs(fr - fc)) AS statistic, any_value(n) AS n, any_value(m) AS m FROM cdf GROUP BY feature
), p AS (
  SELECT feature, n, m, statistic, statistic * sqrt(n * m / (n + m)) AS lam FROM d
)
SELECT feature, CAST(n AS BIGINT) AS n_reference, CAST(m AS BIGINT) AS n_current, statistic,
       CASE WHEN lam < 0.2 THEN 1.0 ELSE least(greatest(2 * (
         SELECT sum(CASE WHEN j % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * j * j * lam * lam))
         FROM range(1, 101) r(j)), 0.0), 1.0) END AS p_value
FROM p
"""

_FEATURE_VALUES = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), sides AS (
  SELECT 0 AS cur, age, limit_bal, pay_delay, bill_amt, pay_amt, prob FROM reference_rows
  UNION ALL SELECT 1, age, limit_bal, pay_delay, bill_amt, pay_amt, prob FROM log
), long AS (
  SELECT cur, 'age' AS feature, CAST(age AS DOUBLE) AS v FROM sides
  UNION ALL SELECT cur, 'limit_bal', limit_bal FROM sides
  UNION ALL SELECT cur, 'pay_delay', CAST(pay_delay AS DOUBLE) FROM sides
  UNION ALL SELECT cur, 'bill_amt', bill_amt FROM sides
  UNION ALL SELECT cur, 'pay_amt', pay_amt FROM sides
  UNION ALL SELECT cur, 'prob', prob FROM sides
), fin AS (
  SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)
)"""

WASSERSTEIN_DRIFT_SQL = _FEATURE_VALUES + """
, tot AS (
  SELECT feature, count(*) FILTER (WHERE cur = 0) AS n, count(*) FILTER (WHERE cur = 1) AS m,
         stddev_pop(v) FILTER (WHERE cur = 0) AS sd
  FROM fin GROUP BY feature
), vc AS (
  SELECT feature, v, count(*) FILTER (WHERE cur = 0) AS a, count(*) FILTER (WHERE cur = 1) AS b
  FROM fin GROUP BY feature, v
), cdf AS (
  SELECT vc.feature, v, sum(a) OVER w / tot.n AS fr, sum(b) OVER w / tot.m AS fc,
         lead(v) OVER (PARTITION BY vc.feature ORDER BY v) AS nv, tot.sd
  FROM vc JOIN tot USING (feature)
  WINDOW w AS (PARTITION BY vc.feature ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT feature, sum(abs(fr - fc) * coalesce(nv - v, 0)) / greatest(any_value(sd), 0.001) AS distance
FROM cdf GROUP BY feature
"""

ROC_CURVE_SQL = _LOG_AND_LABELS + """
, m AS (
  SELECT side, prob, CAST(sum(label) AS DOUBLE) AS p, CAST(sum(1 - label) AS DOUBLE) AS q
  FROM scored GROUP BY side, prob
), c AS (
  SELECT side, prob,
         sum(p) OVER w AS p_ge, sum(q) OVER w AS q_ge,
         sum(p) OVER (PARTITION BY side) AS p_all, sum(q) OVER (PARTITION BY side) AS q_all
  FROM m
  WINDOW w AS (PARTITION BY side ORDER BY prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT side, prob AS threshold, CASE WHEN q_all > 0 THEN q_ge / q_all END AS fpr,
       CASE WHEN p_all > 0 THEN p_ge / p_all END AS tpr
FROM c
"""

PR_CURVE_SQL = _LOG_AND_LABELS + """
, m AS (
  SELECT side, prob, CAST(sum(label) AS DOUBLE) AS p, CAST(sum(1 - label) AS DOUBLE) AS q
  FROM scored GROUP BY side, prob
), c AS (
  SELECT side, prob, sum(p) OVER w AS p_ge, sum(q) OVER w AS q_ge, sum(p) OVER (PARTITION BY side) AS p_all
  FROM m
  WINDOW w AS (PARTITION BY side ORDER BY prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT side, prob AS threshold, CASE WHEN p_ge + q_ge > 0 THEN p_ge / (p_ge + q_ge) END AS precision,
       CASE WHEN p_all > 0 THEN p_ge / p_all END AS recall
FROM c
"""

CLASS_REPORT_SQL = _LOG_AND_LABELS + """
, c AS (
  SELECT side, count(*) AS n,
         count(*) FILTER (WHERE prob >= 0.40 AND label = 1) AS tp,
         count(*) FILTER (WHERE prob >= 0.40 AND label = 0) AS fp,
         count(*) FILTER (WHERE prob < 0.40 AND label = 0) AS tn,
         count(*) FILTER (WHERE prob < 0.40 AND label = 1) AS fn
  FROM scored GROUP BY side
), k AS (
  SELECT side, 1 AS class_label, tp AS hit, fp AS wrong, fn AS missed, n FROM c
  UNION ALL SELECT side, 0, tn, fn, fp, n FROM c
), r AS (
  SELECT *, CASE WHEN hit + wrong > 0 THEN hit / (hit + wrong) END AS precision,
            CASE WHEN hit + missed > 0 THEN hit / (hit + missed) END AS recall FROM k
)
SELECT side, CAST(class_label AS INTEGER) AS class_label, CAST(hit + missed AS BIGINT) AS support,
       (hit + missed) / n AS share, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

NUMERIC_PROFILE_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), sides AS (
  SELECT 'reference' AS side, age, limit_bal, pay_delay, bill_amt, pay_amt, prob FROM reference_rows
  UNION ALL SELECT 'current', age, limit_bal, pay_delay, bill_amt, pay_amt, prob FROM log
), long AS (
  SELECT side, 'age' AS column_name, CAST(age AS DOUBLE) AS x FROM sides
  UNION ALL SELECT side, 'limit_bal', limit_bal FROM sides
  UNION ALL SELECT side, 'pay_delay', CAST(pay_delay AS DOUBLE) FROM sides
  UNION ALL SELECT side, 'bill_amt', bill_amt FROM sides
  UNION ALL SELECT side, 'pay_amt', pay_amt FROM sides
  UNION ALL SELECT side, 'prob', prob FROM sides
), modes AS (
  SELECT side, column_name, x AS mode FROM (
    SELECT side, column_name, x, count(*) AS c FROM long
    WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x) GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY side, column_name ORDER BY c DESC, x ASC) = 1
), agg AS (
  SELECT side, column_name, CAST(count(*) AS BIGINT) AS n_rows,
         CAST(count(*) FILTER (WHERE x IS NULL OR isnan(x)) AS BIGINT) AS n_missing,
         CAST(count(*) FILTER (WHERE isinf(x)) AS BIGINT) AS n_infinite,
         avg(x) FILTER (WHERE NOT isnan(x) AND NOT isinf(x)) AS mean,
         stddev_samp(x) FILTER (WHERE NOT isnan(x) AND NOT isinf(x)) AS std,
         min(x) FILTER (WHERE NOT isnan(x) AND NOT isinf(x)) AS min,
         quantile_cont(x, 0.25) FILTER (WHERE NOT isnan(x) AND NOT isinf(x)) AS p25,
         quantile_cont(x, 0.5) FILTER (WHERE NOT isnan(x) AND NOT isinf(x)) AS p50,
         quantile_cont(x, 0.75) FILTER (WHERE NOT isnan(x) AND NOT isinf(x)) AS p75,
         max(x) FILTER (WHERE NOT isnan(x) AND NOT isinf(x)) AS max,
         CAST(count(DISTINCT x) FILTER (WHERE NOT isnan(x) AND NOT isinf(x)) AS BIGINT) AS n_distinct
  FROM long GROUP BY side, column_name
)
SELECT a.side, a.column_name, n_rows, n_missing, n_infinite, mean, std, min, p25, p50, p75, max,
       CASE WHEN n_rows - n_missing - n_infinite > 0 THEN n_distinct END AS n_distinct, m.mode
FROM agg a LEFT JOIN modes m USING (side, column_name)
"""

CHUNK_BY_SIZE_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), pos AS (
  SELECT 'reference' AS side, ref_id AS row_id,
         row_number() OVER (ORDER BY observed_at, ref_id) - 1 AS position FROM reference_rows
  UNION ALL
  SELECT 'current', pred_id, row_number() OVER (ORDER BY scored_at, pred_id) - 1 FROM log
)
SELECT side, row_id, CAST(position AS BIGINT) AS position, CAST(position // 200 AS BIGINT) AS chunk_index FROM pos
"""

_LABELED_LOG = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), lab AS (
  SELECT pred_id, label FROM outcomes WHERE label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY observed_at DESC, outcome_id DESC) = 1
)"""

MONTHLY_PERFORMANCE_AUDIT_SQL = _LABELED_LOG + """
, r AS (
  SELECT date_trunc('month', CAST(l.scored_at AT TIME ZONE 'UTC' AS DATE)) AS month, l.prob, b.label
  FROM log l JOIN lab b USING (pred_id) WHERE l.prob IS NOT NULL AND NOT isnan(l.prob)
), m AS (
  SELECT month, prob, CAST(sum(label) AS DOUBLE) AS p, CAST(sum(1 - label) AS DOUBLE) AS q FROM r GROUP BY month, prob
), a AS (
  SELECT month, sum(p * (coalesce(below, 0) + q / 2)) AS t, sum(p) AS sp, sum(q) AS sq FROM (
    SELECT *, sum(q) OVER (PARTITION BY month ORDER BY prob ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
    FROM m) GROUP BY month
), c AS (
  SELECT month, count(*) AS n,
         count(*) FILTER (WHERE prob >= 0.40 AND label = 1) AS tp,
         count(*) FILTER (WHERE prob >= 0.40 AND label = 0) AS fp,
         count(*) FILTER (WHERE prob < 0.40 AND label = 1) AS fn,
         avg(label) AS positive_rate, avg(prob) AS mean_prob
  FROM r GROUP BY month
), s AS (
  SELECT c.*, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall, a.t, a.sp, a.sq
  FROM c JOIN a USING (month)
)
SELECT CAST(month AS DATE) AS month, CAST(n AS BIGINT) AS n_labeled,
       CASE WHEN sp > 0 AND sq > 0 THEN t / (sp * sq) END AS auc, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       positive_rate, mean_prob
FROM s
"""

PARTNER_QUALITY_REPORT_SQL = _LABELED_LOG + """
, r AS (
  SELECT l.partner_id, l.prob, b.label FROM log l LEFT JOIN lab b USING (pred_id)
), m AS (
  SELECT partner_id, prob, CAST(sum(label) AS DOUBLE) AS p, CAST(sum(1 - label) AS DOUBLE) AS q
  FROM r WHERE label IS NOT NULL AND prob IS NOT NULL AND NOT isnan(prob) GROUP BY partner_id, prob
), a AS (
  SELECT partner_id, sum(p * (coalesce(below, 0) + q / 2)) AS t, sum(p) AS sp, sum(q) AS sq FROM (
    SELECT *, sum(q) OVER (PARTITION BY partner_id ORDER BY prob ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS below FROM m) GROUP BY partner_id
), g AS (
  SELECT partner_id, count(*) AS n_predictions,
         avg(prob) FILTER (WHERE prob IS NOT NULL AND NOT isnan(prob)) AS mean_prob,
         count(label) AS n_labeled, avg(label) AS positive_rate
  FROM r GROUP BY partner_id
)
SELECT g.partner_id, trim(p.name) AS name, CAST(n_predictions AS BIGINT) AS n_predictions, mean_prob,
       CAST(n_labeled AS BIGINT) AS n_labeled, positive_rate,
       CASE WHEN a.sp > 0 AND a.sq > 0 THEN a.t / (a.sp * a.sq) END AS realized_auc
FROM g LEFT JOIN partners p USING (partner_id) LEFT JOIN a USING (partner_id)
"""

LATE_LABEL_JOIN_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), lab AS (
  SELECT o.pred_id, o.label FROM outcomes o JOIN log l USING (pred_id)
  WHERE o.label IS NOT NULL AND o.observed_at >= l.scored_at
  QUALIFY row_number() OVER (PARTITION BY o.pred_id ORDER BY o.observed_at DESC, o.outcome_id DESC) = 1
), r AS (
  SELECT CAST(date_trunc('month', CAST(l.scored_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month, l.prob, b.label
  FROM log l LEFT JOIN lab b USING (pred_id)
)
SELECT month, CAST(count(*) AS BIGINT) AS n_predictions, CAST(count(label) AS BIGINT) AS n_labeled,
       count(label) / count(*) AS coverage, CAST(count(*) - count(label) AS BIGINT) AS n_pending,
       avg(label) AS positive_rate,
       avg(prob) FILTER (WHERE label IS NOT NULL AND prob IS NOT NULL AND NOT isnan(prob)) AS mean_prob
FROM r GROUP BY month
"""

CATEGORICAL_PROFILE_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), v AS (
  SELECT education AS x, count(*) FILTER (WHERE side = 0) AS r, count(*) FILTER (WHERE side = 1) AS c
  FROM (SELECT 0 AS side, education FROM reference_rows UNION ALL SELECT 1, education FROM log)
  WHERE education IS NOT NULL GROUP BY education
), rm AS (
  SELECT x AS ref_mode, r FROM v WHERE r > 0 QUALIFY row_number() OVER (ORDER BY r DESC, x ASC) = 1
), cm AS (
  SELECT x AS cur_mode, c FROM v WHERE c > 0 QUALIFY row_number() OVER (ORDER BY c DESC, x ASC) = 1
)
SELECT 'education' AS column_name,
       CAST((SELECT count(*) FROM v WHERE r > 0) AS BIGINT) AS ref_distinct,
       CAST((SELECT count(*) FROM v WHERE c > 0) AS BIGINT) AS cur_distinct,
       CAST((SELECT ref_mode FROM rm) AS BIGINT) AS ref_mode, CAST((SELECT cur_mode FROM cm) AS BIGINT) AS cur_mode,
       (SELECT r FROM rm) / (SELECT sum(r) FROM v) AS ref_mode_share,
       (SELECT c FROM cm) / (SELECT sum(c) FROM v) AS cur_mode_share,
       CAST((SELECT count(*) FROM v WHERE c > 0 AND r = 0) AS BIGINT) AS n_new,
       CAST((SELECT count(*) FROM v WHERE r > 0 AND c = 0) AS BIGINT) AS n_absent
"""

# Both sides cut into chunks of 200 rows: the reference in (observed_at, ref_id)
# order, the deduplicated log in (scored_at, pred_id) order.
_CHUNKED_SIDES = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), ch AS (
  SELECT 'reference' AS side, (row_number() OVER (ORDER BY observed_at, ref_id) - 1) // 200 AS chunk_index,
         age, limit_bal, pay_delay, bill_amt, pay_amt, education, prob FROM reference_rows
  UNION ALL
  SELECT 'current', (row_number() OVER (ORDER BY scored_at, pred_id) - 1) // 200,
         age, limit_bal, pay_delay, bill_amt, pay_amt, education, prob FROM log
), long AS (
  SELECT side, chunk_index, 'age' AS column_name, CAST(age AS DOUBLE) AS x FROM ch
  UNION ALL SELECT side, chunk_index, 'limit_bal', limit_bal FROM ch
  UNION ALL SELECT side, chunk_index, 'pay_delay', CAST(pay_delay AS DOUBLE) FROM ch
  UNION ALL SELECT side, chunk_index, 'bill_amt', bill_amt FROM ch
  UNION ALL SELECT side, chunk_index, 'pay_amt', pay_amt FROM ch
  UNION ALL SELECT side, chunk_index, 'education', CAST(education AS DOUBLE) FROM ch
  UNION ALL SELECT side, chunk_index, 'prob', prob FROM ch
)"""

CHUNK_MISSING_RATE_SQL = _CHUNKED_SIDES + """
, per AS (
  SELECT side, chunk_index, column_name, count(*) AS n_rows,
         avg(CASE WHEN x IS NULL OR isnan(x) OR isinf(x) THEN 1.0 ELSE 0.0 END) AS missing_share
  FROM long GROUP BY side, chunk_index, column_name
), thr AS (
  SELECT column_name, least(greatest(avg(missing_share) - 3 * stddev_pop(missing_share), 0.0), 1.0) AS lo,
         least(greatest(avg(missing_share) + 3 * stddev_pop(missing_share), 0.0), 1.0) AS hi
  FROM per WHERE side = 'reference' GROUP BY column_name
)
SELECT CAST(chunk_index AS BIGINT) AS chunk_index, column_name, CAST(n_rows AS BIGINT) AS n_rows, missing_share,
       lo AS lower_threshold, hi AS upper_threshold,
       coalesce(missing_share < lo, false) OR coalesce(missing_share > hi, false) AS alert
FROM per LEFT JOIN thr USING (column_name) WHERE side = 'current'
"""

CHUNK_SUMMARY_STATS_SQL = _CHUNKED_SIDES + """
, fin AS (
  SELECT side, chunk_index, column_name, CASE WHEN NOT isnan(x) AND NOT isinf(x) THEN x END AS x
  FROM long WHERE column_name <> 'education'
), per AS (
  SELECT side, chunk_index, column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std
  FROM fin GROUP BY side, chunk_index, column_name
), thr AS (
  SELECT column_name, avg(mean) - 3 * stddev_pop(mean) AS lo, avg(mean) + 3 * stddev_pop(mean) AS hi
  FROM per WHERE side = 'reference' AND mean IS NOT NULL GROUP BY column_name
)
SELECT CAST(chunk_index AS BIGINT) AS chunk_index, column_name, CAST(n_values AS BIGINT) AS n_values, mean, std,
       lo AS lower_threshold, hi AS upper_threshold,
       CASE WHEN mean IS NOT NULL THEN coalesce(mean < lo, false) OR coalesce(mean > hi, false) END AS alert
FROM per LEFT JOIN thr USING (column_name) WHERE side = 'current'
"""

RULE_LABEL_SQL = """
SELECT ref_id,
       CASE WHEN pay_delay IS NULL OR bill_amt IS NULL OR isnan(bill_amt) OR isinf(bill_amt)
                 OR limit_bal IS NULL OR isnan(limit_bal) OR isinf(limit_bal) OR limit_bal + 1 = 0 THEN NULL
            ELSE CAST(0.5 * CAST(pay_delay > 2 AS INT) + 0.3 * CAST(bill_amt / (limit_bal + 1) > 0.7 AS INT) > 0.45
                      AS INT) END AS rule_label,
       label
FROM reference_rows
"""

CLIP_FEATURES_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
)
SELECT pred_id,
       CASE WHEN limit_bal IS NULL OR isnan(limit_bal) THEN limit_bal
            ELSE least(greatest(limit_bal, 10000.0), 800000.0) END AS limit_bal,
       CASE WHEN bill_amt IS NULL OR isnan(bill_amt) THEN bill_amt
            ELSE least(greatest(bill_amt, 0.0), 500000.0) END AS bill_amt,
       CASE WHEN pay_amt IS NULL OR isnan(pay_amt) THEN pay_amt
            ELSE least(greatest(pay_amt, 0.0), 200000.0) END AS pay_amt
FROM log
"""

STANDARD_SCALE_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), fin AS (
  SELECT CASE WHEN NOT isinf(CAST(age AS DOUBLE)) THEN CAST(age AS DOUBLE) END AS age,
         CASE WHEN NOT isnan(limit_bal) AND NOT isinf(limit_bal) THEN limit_bal END AS limit_bal,
         CAST(pay_delay AS DOUBLE) AS pay_delay,
         CASE WHEN NOT isnan(bill_amt) AND NOT isinf(bill_amt) THEN bill_amt END AS bill_amt,
         CASE WHEN NOT isnan(pay_amt) AND NOT isinf(pay_amt) THEN pay_amt END AS pay_amt,
         CAST(education AS DOUBLE) AS education
  FROM reference_rows
), fit AS (
  SELECT avg(age) AS m_age, stddev_pop(age) AS s_age, avg(limit_bal) AS m_limit_bal,
         stddev_pop(limit_bal) AS s_limit_bal, avg(pay_delay) AS m_pay_delay, stddev_pop(pay_delay) AS s_pay_delay,
         avg(bill_amt) AS m_bill_amt, stddev_pop(bill_amt) AS s_bill_amt, avg(pay_amt) AS m_pay_amt,
         stddev_pop(pay_amt) AS s_pay_amt, avg(education) AS m_education, stddev_pop(education) AS s_education
  FROM fin
)
SELECT pred_id,
       CASE WHEN age IS NOT NULL AND s_age > 0 THEN (age - m_age) / s_age END AS z_age,
       CASE WHEN NOT isnan(limit_bal) AND NOT isinf(limit_bal) AND s_limit_bal > 0
            THEN (limit_bal - m_limit_bal) / s_limit_bal END AS z_limit_bal,
       CASE WHEN pay_delay IS NOT NULL AND s_pay_delay > 0 THEN (pay_delay - m_pay_delay) / s_pay_delay END AS z_pay_delay,
       CASE WHEN NOT isnan(bill_amt) AND NOT isinf(bill_amt) AND s_bill_amt > 0
            THEN (bill_amt - m_bill_amt) / s_bill_amt END AS z_bill_amt,
       CASE WHEN NOT isnan(pay_amt) AND NOT isinf(pay_amt) AND s_pay_amt > 0
            THEN (pay_amt - m_pay_amt) / s_pay_amt END AS z_pay_amt,
       CASE WHEN education IS NOT NULL AND s_education > 0
            THEN (education - m_education) / s_education END AS z_education
FROM log, fit
"""

CLASS_SEPARATION_SQL = _LOG_AND_LABELS + """
, grid AS (
  SELECT * FROM (VALUES ('reference'), ('current')) s(side), (VALUES (0), (1)) a(actual), range(10) b(bin)
), cells AS (
  SELECT side, label AS actual, least(CAST(floor(prob * 10) AS INTEGER), 9) AS bin FROM scored
), counts AS (
  SELECT g.side, g.actual, g.bin, count(c.side) AS n
  FROM grid g LEFT JOIN cells c ON c.side = g.side AND c.actual = g.actual AND c.bin = g.bin
  GROUP BY g.side, g.actual, g.bin
)
SELECT side, CAST(actual AS INTEGER) AS actual, CAST(bin AS INTEGER) AS bin, CAST(n AS BIGINT) AS n,
       CASE WHEN sum(n) OVER (PARTITION BY side, actual) > 0
            THEN n / sum(n) OVER (PARTITION BY side, actual) END AS share
FROM counts
"""

DATASET_PROFILE_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), sides AS (
  SELECT 'reference' AS side, CAST(age AS DOUBLE) AS age, limit_bal, CAST(pay_delay AS DOUBLE) AS pay_delay,
         bill_amt, pay_amt, CAST(education AS DOUBLE) AS education, prob FROM reference_rows
  UNION ALL
  SELECT 'current', CAST(age AS DOUBLE), limit_bal, CAST(pay_delay AS DOUBLE), bill_amt, pay_amt,
         CAST(education AS DOUBLE), prob FROM log
), rows AS (
  SELECT side, count(*) AS n_rows,
         count(*) FILTER (WHERE (age IS NULL OR isnan(age) OR isinf(age))
                          AND (limit_bal IS NULL OR isnan(limit_bal) OR isinf(limit_bal))
                          AND (pay_delay IS NULL OR isnan(pay_delay) OR isinf(pay_delay))
                          AND (bill_amt IS NULL OR isnan(bill_amt) OR isinf(bill_amt))
                          AND (pay_amt IS NULL OR isnan(pay_amt) OR isinf(pay_amt))
                          AND (education IS NULL OR isnan(education) OR isinf(education))
                          AND (prob IS NULL OR isnan(prob) OR isinf(prob))) AS n_empty_rows
  FROM sides GROUP BY side
), tuples AS (
  SELECT side, count(*) AS n_tuples FROM (
    SELECT DISTINCT side, age, limit_bal, pay_delay, bill_amt, pay_amt, education, prob FROM sides)
  GROUP BY side
), long AS (
  SELECT side, 'age' AS column_name, age AS x FROM sides
  UNION ALL SELECT side, 'limit_bal', limit_bal FROM sides
  UNION ALL SELECT side, 'pay_delay', pay_delay FROM sides
  UNION ALL SELECT side, 'bill_amt', bill_amt FROM sides
  UNION ALL SELECT side, 'pay_amt', pay_amt FROM sides
  UNION ALL SELECT side, 'education', education FROM sides
  UNION ALL SELECT side, 'prob', prob FROM sides
), vc AS (
  SELECT side, column_name, x, count(*) AS n FROM long
  WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x) GROUP BY side, column_name, x
), per_col AS (
  SELECT side, column_name, count(*) AS k, max(n) AS top FROM vc GROUP BY side, column_name
), col_stats AS (
  SELECT p.side, count(*) FILTER (WHERE k = 1) AS n_constant,
         count(*) FILTER (WHERE top >= 0.95 * r.n_rows) AS n_almost, count(*) AS n_nonempty
  FROM per_col p JOIN rows r USING (side) GROUP BY p.side
)
SELECT r.side, CAST(n_rows AS BIGINT) AS n_rows, CAST(7 AS INTEGER) AS n_columns,
       CAST(coalesce(n_constant, 0) AS INTEGER) AS n_constant_columns,
       CAST(coalesce(n_almost, 0) AS INTEGER) AS n_almost_constant_columns,
       CAST(7 - coalesce(n_nonempty, 0) AS INTEGER) AS n_empty_columns,
       CAST(n_empty_rows AS BIGINT) AS n_empty_rows, CAST(n_rows - n_tuples AS BIGINT) AS n_duplicate_rows
FROM rows r JOIN tuples t USING (side) LEFT JOIN col_stats c USING (side)
"""

RISK_BAND_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
)
SELECT pred_id, prob,
       CASE WHEN prob IS NULL OR isnan(prob) OR isinf(prob) THEN prob
            ELSE CAST(round(CAST(CAST(prob AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DOUBLE) END AS prob_4dp,
       CASE WHEN prob IS NULL OR isnan(prob) THEN NULL
            WHEN prob >= 0.70 THEN 'HIGH' WHEN prob >= 0.40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM log
"""

JS_DRIFT_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), sides AS (
  SELECT 0 AS cur, age, limit_bal, pay_delay, bill_amt, pay_amt, education FROM reference_rows
  UNION ALL SELECT 1, age, limit_bal, pay_delay, bill_amt, pay_amt, education FROM log
), long AS (
  SELECT cur, 'age' AS feature, CAST(age AS DOUBLE) AS v FROM sides
  UNION ALL SELECT cur, 'limit_bal', limit_bal FROM sides
  UNION ALL SELECT cur, 'pay_delay', CAST(pay_delay AS DOUBLE) FROM sides
  UNION ALL SELECT cur, 'bill_amt', bill_amt FROM sides
  UNION ALL SELECT cur, 'pay_amt', pay_amt FROM sides
  UNION ALL SELECT cur, 'education', CAST(education AS DOUBLE) FROM sides
), fin AS (
  SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)
), summ AS (
  SELECT feature, min(v) AS lo, max(v) AS hi, count(*) FILTER (WHERE cur = 0) AS n,
         count(*) FILTER (WHERE cur = 1) AS m, count(DISTINCT v) AS k
  FROM fin GROUP BY feature
), s2 AS (
  SELECT summ.*, (fs.kind = 'numeric' AND k > 20) AS binned, CAST(ceil(log2(n + m)) + 1 AS BIGINT) AS b
  FROM summ JOIN feature_specs fs USING (feature)
), cells AS (
  SELECT fin.feature,
         CASE WHEN binned THEN least(floor((v - lo) / ((hi - lo) / b)), b - 1) ELSE v END AS cell,
         count(*) FILTER (WHERE cur = 0) AS n_r, count(*) FILTER (WHERE cur = 1) AS n_c
  FROM fin JOIN s2 USING (feature) GROUP BY ALL
), shares AS (
  SELECT feature, n_r / n AS p, n_c / m AS q FROM cells JOIN s2 USING (feature) WHERE n > 0 AND m > 0
), per AS (
  SELECT feature, sum(CASE WHEN p > 0 THEN 0.5 * p * ln(p / ((p + q) / 2)) ELSE 0.0 END
                      + CASE WHEN q > 0 THEN 0.5 * q * ln(q / ((p + q) / 2)) ELSE 0.0 END) AS js
  FROM shares GROUP BY feature
), feats AS (
  SELECT * FROM (VALUES ('age'), ('limit_bal'), ('pay_delay'), ('bill_amt'), ('pay_amt'), ('education')) t(feature)
)
SELECT feats.feature, CAST(CASE WHEN binned THEN b ELSE k END AS BIGINT) AS n_cells,
       CASE WHEN n > 0 AND m > 0 THEN sqrt(greatest(js, 0.0)) END AS distance
FROM feats LEFT JOIN s2 USING (feature) LEFT JOIN per USING (feature)
"""

FEATURE_HISTOGRAMS_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), sides AS (
  SELECT 'reference' AS side, age, limit_bal, pay_delay, bill_amt, pay_amt, education FROM reference_rows
  UNION ALL SELECT 'current', age, limit_bal, pay_delay, bill_amt, pay_amt, education FROM log
), long AS (
  SELECT side, 'age' AS feature, CAST(age AS DOUBLE) AS v FROM sides
  UNION ALL SELECT side, 'limit_bal', limit_bal FROM sides
  UNION ALL SELECT side, 'pay_delay', CAST(pay_delay AS DOUBLE) FROM sides
  UNION ALL SELECT side, 'bill_amt', bill_amt FROM sides
  UNION ALL SELECT side, 'pay_amt', pay_amt FROM sides
  UNION ALL SELECT side, 'education', CAST(education AS DOUBLE) FROM sides
), fin AS (
  SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)
), rng AS (
  SELECT feature, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30 AS width FROM fin GROUP BY feature
), counts AS (
  SELECT fin.feature, side,
         CASE WHEN hi = lo THEN 0 ELSE CAST(least(floor((v - lo) / width), 29) AS INTEGER) END AS bin,
         count(*) AS n
  FROM fin JOIN rng USING (feature) GROUP BY ALL
), grid AS (
  SELECT rng.*, s.side, b.bin FROM rng, (VALUES ('reference'), ('current')) s(side),
         (SELECT CAST(range AS INTEGER) AS bin FROM range(30)) b
  WHERE hi <> lo OR b.bin = 0
)
SELECT g.feature, g.side, g.bin,
       g.lo + g.bin * CASE WHEN g.hi = g.lo THEN 0.0 ELSE g.width END AS bin_start,
       g.lo + g.bin * CASE WHEN g.hi = g.lo THEN 0.0 ELSE g.width END
            + CASE WHEN g.hi = g.lo THEN 0.0 ELSE g.width END AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid g LEFT JOIN counts c ON c.feature = g.feature AND c.side = g.side AND c.bin = g.bin
"""

CORRELATION_SHIFT_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), sides AS (
  SELECT 'reference' AS side, row_number() OVER () AS rid, age, limit_bal, pay_delay, bill_amt, pay_amt,
         education, prob FROM reference_rows
  UNION ALL
  SELECT 'current', row_number() OVER (), age, limit_bal, pay_delay, bill_amt, pay_amt, education, prob FROM log
), long AS (
  SELECT side, rid, 1 AS pos, 'age' AS c, CAST(age AS DOUBLE) AS x FROM sides
  UNION ALL SELECT side, rid, 2, 'limit_bal', limit_bal FROM sides
  UNION ALL SELECT side, rid, 3, 'pay_delay', CAST(pay_delay AS DOUBLE) FROM sides
  UNION ALL SELECT side, rid, 4, 'bill_amt', bill_amt FROM sides
  UNION ALL SELECT side, rid, 5, 'pay_amt', pay_amt FROM sides
  UNION ALL SELECT side, rid, 6, 'education', CAST(education AS DOUBLE) FROM sides
  UNION ALL SELECT side, rid, 7, 'prob', prob FROM sides
), fin AS (
  SELECT * FROM long WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)
), agg AS (
  SELECT a.side, a.c AS column_a, b.c AS column_b, count(*) AS n, covar_pop(a.x, b.x) AS cov,
         stddev_pop(a.x) AS sa, stddev_pop(b.x) AS sb
  FROM fin a JOIN fin b ON a.side = b.side AND a.rid = b.rid AND a.pos < b.pos
  GROUP BY a.side, a.c, b.c
), corrs AS (
  SELECT side, column_a, column_b, CASE WHEN n >= 2 AND sa > 0 AND sb > 0 THEN cov / (sa * sb) END AS corr FROM agg
), cols AS (
  SELECT * FROM (VALUES (1, 'age'), (2, 'limit_bal'), (3, 'pay_delay'), (4, 'bill_amt'), (5, 'pay_amt'),
                        (6, 'education'), (7, 'prob')) t(pos, c)
), grid AS (
  SELECT a.c AS column_a, b.c AS column_b FROM cols a JOIN cols b ON a.pos < b.pos
)
SELECT g.column_a, g.column_b, r.corr AS ref_corr, k.corr AS cur_corr, k.corr - r.corr AS delta
FROM grid g
LEFT JOIN corrs r ON r.side = 'reference' AND r.column_a = g.column_a AND r.column_b = g.column_b
LEFT JOIN corrs k ON k.side = 'current' AND k.column_a = g.column_a AND k.column_b = g.column_b
"""

DRIFT_TEST_SELECTION_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), sides AS (
  SELECT 0 AS cur, age, limit_bal, pay_delay, bill_amt, pay_amt, education FROM reference_rows
  UNION ALL SELECT 1, age, limit_bal, pay_delay, bill_amt, pay_amt, education FROM log
), long AS (
  SELECT cur, 'age' AS feature, CAST(age AS DOUBLE) AS v FROM sides
  UNION ALL SELECT cur, 'limit_bal', limit_bal FROM sides
  UNION ALL SELECT cur, 'pay_delay', CAST(pay_delay AS DOUBLE) FROM sides
  UNION ALL SELECT cur, 'bill_amt', bill_amt FROM sides
  UNION ALL SELECT cur, 'pay_amt', pay_amt FROM sides
  UNION ALL SELECT cur, 'education', CAST(education AS DOUBLE) FROM sides
), stats AS (
  SELECT feature, count(*) FILTER (WHERE cur = 0) AS n, count(*) FILTER (WHERE cur = 1) AS m,
         count(DISTINCT v) AS k
  FROM long WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v) GROUP BY feature
), chosen AS (
  SELECT fs.feature, fs.kind, coalesce(n, 0) AS n, coalesce(m, 0) AS m, coalesce(k, 0) AS k,
         CASE WHEN coalesce(n, 0) = 0 OR coalesce(m, 0) = 0 THEN NULL
              WHEN fs.kind = 'numeric' AND k > 5 AND n <= 1000 THEN 'ks'
              WHEN fs.kind = 'numeric' AND k > 5 THEN 'wasserstein'
              WHEN n <= 1000 AND k <= 2 THEN 'z'
              WHEN n <= 1000 THEN 'chi2'
              ELSE 'jensen_shannon' END AS method
  FROM feature_specs fs LEFT JOIN stats USING (feature)
)
SELECT feature, kind, CAST(n AS BIGINT) AS n_reference, CAST(m AS BIGINT) AS n_current,
       CAST(k AS BIGINT) AS n_distinct, method,
       CASE WHEN method IN ('ks', 'z', 'chi2') THEN 0.05 WHEN method IS NOT NULL THEN 0.1 END::DOUBLE AS threshold
FROM chosen
"""

QUALITY_BY_FEATURE_SQL = """
WITH log AS (
  SELECT * FROM predictions
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY logged_at) = 1
), lab AS (
  SELECT pred_id, label FROM outcomes WHERE label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY observed_at DESC, outcome_id DESC) = 1
), sides AS (
  SELECT 'reference' AS side, prob, label, age, limit_bal, pay_delay, bill_amt, pay_amt, education FROM reference_rows
  UNION ALL
  SELECT 'current', l.prob, b.label, l.age, l.limit_bal, l.pay_delay, l.bill_amt, l.pay_amt, l.education
  FROM log l JOIN lab b USING (pred_id)
), scored AS (
  SELECT * FROM sides WHERE prob IS NOT NULL AND NOT isnan(prob)
), long AS (
  SELECT side, prob, label, 'age' AS feature, CAST(age AS DOUBLE) AS v FROM scored
  UNION ALL SELECT side, prob, label, 'limit_bal', limit_bal FROM scored
  UNION ALL SELECT side, prob, label, 'pay_delay', CAST(pay_delay AS DOUBLE) FROM scored
  UNION ALL SELECT side, prob, label, 'bill_amt', bill_amt FROM scored
  UNION ALL SELECT side, prob, label, 'pay_amt', pay_amt FROM scored
  UNION ALL SELECT side, prob, label, 'education', CAST(education AS DOUBLE) FROM scored
), ref_vals AS (
  SELECT 'age' AS feature, CAST(age AS DOUBLE) AS v FROM reference_rows
  UNION ALL SELECT 'limit_bal', limit_bal FROM reference_rows
  UNION ALL SELECT 'pay_delay', CAST(pay_delay AS DOUBLE) FROM reference_rows
  UNION ALL SELECT 'bill_amt', bill_amt FROM reference_rows
  UNION ALL SELECT 'pay_amt', pay_amt FROM reference_rows
), ranked AS (
  SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS rk,
         count(*) OVER (PARTITION BY feature) AS n
  FROM ref_vals WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)
), edges AS (
  SELECT r.feature, r.v AS e FROM ranked r, range(1, 10) k(k) WHERE r.rk = CAST(ceil(k.k * r.n / 10.0) AS BIGINT)
), binned AS (
  SELECT side, prob, label, feature,
         CASE WHEN v IS NULL OR isnan(v) OR isinf(v) THEN -1
              WHEN feature = 'education' THEN CAST(v AS INTEGER)
              ELSE (SELECT count(*) FROM edges e WHERE e.feature = long.feature AND e.e <= long.v) END AS bin
  FROM long
)
SELECT side, feature, CAST(bin AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE prob >= 0.40 AND label = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE prob >= 0.40 AND label <> 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE prob < 0.40 AND label <> 1) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE prob < 0.40 AND label = 1) AS BIGINT) AS fn,
       avg(CAST(label AS DOUBLE)) AS positive_rate, avg(prob) AS mean_prob
FROM binned GROUP BY side, feature, bin
"""
