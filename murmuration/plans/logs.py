"""Jobs over appended per-batch quality logs (training and evaluation CSVs
parsed into typed columns): runs, retry copies, smoothing and roll-ups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmuration.functions.metrics import COUNT_COLUMNS, with_metrics
from murmuration.sources.tables import read_table

# Classifiers are logged in this order for every batch.
CLASSIFIER_ORDER = ["PA", "NB", "SGD"]
VALUE_COLUMNS = ["log_file", "batch_no", "classifier", "accuracy", "recall_0", "recall_4", "precision_0", "precision_4",
                 "f1_0", "f1_4", "features", "cm00", "cm04", "cm40", "cm44", "batch_size"]


def classifier_rank(c: Column) -> Column:
    expr = F.lit(len(CLASSIFIER_ORDER))
    for i, name in reversed(list(enumerate(CLASSIFIER_ORDER))):
        expr = F.when(c == name, F.lit(i)).otherwise(expr)
    return expr


def is_eval_file(log_file: Column) -> Column:
    return F.regexp_extract(log_file, r"([^/]*)$", 1).startswith("eval")


def any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def valid(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def kept_lines(log: DataFrame) -> DataFrame:
    """Log lines without retry copies, with ``run_no`` and ``is_eval``.

    A retry copy equals the previous line of its file in every value
    column (nulls and NaNs equal). A run starts at a file's first kept line
    and wherever (batch_no, classifier order) stops increasing.
    """
    w = Window.partitionBy("log_file").orderBy("line_no")
    same = F.lit(True)
    for c in VALUE_COLUMNS[1:]:
        same = same & F.coalesce(F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(False))
    kept = log.withColumn("_copy", F.coalesce(same & F.lag("line_no").over(w).isNotNull(), F.lit(False))).filter(~F.col("_copy"))
    kept = kept.withColumn("_ord", classifier_rank(F.col("classifier")))
    pb, po = F.lag("batch_no").over(w), F.lag("_ord").over(w)
    start = pb.isNull() | (F.col("batch_no") < pb) | ((F.col("batch_no") == pb) & (F.col("_ord") <= po))
    kept = kept.withColumn("_start", F.when(start, 1).otherwise(0))
    kept = kept.withColumn("run_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return kept.withColumn("is_eval", is_eval_file(F.col("log_file"))).drop("_copy", "_start")


def log_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept log lines with their run number."""
    k = kept_lines(read_table(spark, data_dir, "metric_log"))
    return k.select("line_id", "log_file", "line_no", "run_no", "batch_no", "classifier", "is_eval")


def learning_curve(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Ten-batch moving average of accuracy per file, run and classifier."""
    k = kept_lines(read_table(spark, data_dir, "metric_log")).filter(valid(F.col("accuracy")))
    w = Window.partitionBy("log_file", "run_no", "classifier").orderBy("batch_no").rangeBetween(-(width - 1), 0)
    return k.select("log_file", "run_no", "classifier", "batch_no", "accuracy",
                    F.avg("accuracy").over(w).alias("moving_accuracy"), F.count(F.lit(1)).over(w).cast("int").alias("n_window"))


def best_classifier_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most accurate classifier of every logged batch and its lead over the next."""
    k = kept_lines(read_table(spark, data_dir, "metric_log")).filter(valid(F.col("accuracy")))
    ranked = k.groupBy("log_file", "run_no", "batch_no").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("accuracy")).alias("neg"), F.col("_ord"), "classifier", "accuracy"))).alias("r"))
    return ranked.select("log_file", "run_no", "batch_no", F.col("r")[0]["classifier"].alias("best"),
                         F.col("r")[0]["accuracy"].alias("accuracy"),
                         F.when(F.size("r") > 1, F.col("r")[0]["accuracy"] - F.col("r")[1]["accuracy"]).alias("margin"))


def log_consistency(spark: SparkSession, data_dir: str, tol: float = 1e-9) -> DataFrame:
    """Lines cut short, or whose metrics contradict their confusion counts."""
    log = read_table(spark, data_dir, "metric_log")
    ev = is_eval_file(F.col("log_file"))
    truncated = (any_null(["batch_size", "accuracy", "recall_0", "recall_4", "precision_0", "precision_4"])
                 | (ev & any_null(["features", *COUNT_COLUMNS])))
    m = with_metrics(log.select("line_id", *COUNT_COLUMNS)).select(
        "line_id", *[F.col(x).alias(f"_e_{x}") for x in ["n_rows", "accuracy", "recall_0", "recall_4", "precision_0", "precision_4"]])
    j = log.join(m, "line_id")
    present = ~any_null(COUNT_COLUMNS)
    diff = F.lit(False)
    for x in ["accuracy", "recall_0", "recall_4", "precision_0", "precision_4"]:
        diff = diff | F.coalesce(F.abs(F.col(x) - F.col(f"_e_{x}")) > tol, F.lit(False))
    mismatch = present & (F.col("_e_n_rows") > 0) & diff
    probs = F.array_compact(F.array(F.when(mismatch, F.lit("mismatch")), F.when(truncated, F.lit("truncated"))))
    return j.select("line_id", "log_file", "line_no", probs.alias("problems")).filter(F.size("problems") > 0)


def confusion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed confusion counts and overall metrics per evaluation run and classifier."""
    k = kept_lines(read_table(spark, data_dir, "metric_log")).filter(F.col("is_eval"))
    k = k.filter(~any_null(COUNT_COLUMNS))
    s = k.groupBy("log_file", "run_no", "classifier").agg(
        F.count(F.lit(1)).alias("n_batches"), *[F.sum(x).alias(x) for x in COUNT_COLUMNS])
    return with_metrics(s).select("log_file", "run_no", "classifier", "n_batches", *COUNT_COLUMNS, "accuracy",
                                  "recall_0", "recall_4", "precision_0", "precision_4", "f1_0", "f1_4")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and classifier: batches, first, last, mean and best accuracy, mean F1."""
    k = kept_lines(read_table(spark, data_dir, "metric_log"))
    acc = F.when(valid(F.col("accuracy")), F.col("accuracy"))
    ok = valid(F.col("accuracy"))
    return k.groupBy("log_file", "run_no", "classifier").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.min_by(acc, F.when(ok, F.col("batch_no"))).alias("first_accuracy"),
        F.max_by(acc, F.when(ok, F.col("batch_no"))).alias("last_accuracy"),
        F.avg(acc).alias("mean_accuracy"), F.max(acc).alias("max_accuracy"),
        F.avg(F.when(valid(F.col("f1_0")), F.col("f1_0"))).alias("mean_f1_0"),
        F.avg(F.when(valid(F.col("f1_4")), F.col("f1_4"))).alias("mean_f1_4"))


def hash_width_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged evaluation accuracy per hash width and classifier, mean and pooled."""
    k = kept_lines(read_table(spark, data_dir, "metric_log")).filter(
        F.col("is_eval") & F.col("features").isNotNull() & valid(F.col("accuracy")))
    full = ~any_null(COUNT_COLUMNS)
    g = k.groupBy("features", "classifier").agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg("accuracy").alias("mean_accuracy"),
        F.sum(F.when(full, F.col("cm00") + F.col("cm44"))).alias("_hit"),
        F.sum(F.when(full, F.col("cm00") + F.col("cm04") + F.col("cm40") + F.col("cm44"))).alias("_all"))
    return g.select("features", "classifier", "n_lines", "mean_accuracy",
                    F.when(F.col("_all") > 0, F.col("_hit") / F.col("_all")).alias("pooled_accuracy"))


# Reference SQL (DuckDB) of the log jobs, over a view named metric_log.
_KEPT_SQL = """
WITH m AS (
  SELECT *, CASE classifier WHEN 'PA' THEN 0 WHEN 'NB' THEN 1 WHEN 'SGD' THEN 2 ELSE 3 END AS ord,
         regexp_extract(log_file, '([^/]*)$', 1) LIKE 'eval%' AS is_eval,
         lag(line_no) OVER w IS NOT NULL
         AND batch_no IS NOT DISTINCT FROM lag(batch_no) OVER w AND classifier IS NOT DISTINCT FROM lag(classifier) OVER w
         AND accuracy IS NOT DISTINCT FROM lag(accuracy) OVER w AND recall_0 IS NOT DISTINCT FROM lag(recall_0) OVER w
         AND recall_4 IS NOT DISTINCT FROM lag(recall_4) OVER w AND precision_0 IS NOT DISTINCT FROM lag(precision_0) OVER w
         AND precision_4 IS NOT DISTINCT FROM lag(precision_4) OVER w AND f1_0 IS NOT DISTINCT FROM lag(f1_0) OVER w
         AND f1_4 IS NOT DISTINCT FROM lag(f1_4) OVER w AND features IS NOT DISTINCT FROM lag(features) OVER w
         AND cm00 IS NOT DISTINCT FROM lag(cm00) OVER w AND cm04 IS NOT DISTINCT FROM lag(cm04) OVER w
         AND cm40 IS NOT DISTINCT FROM lag(cm40) OVER w AND cm44 IS NOT DISTINCT FROM lag(cm44) OVER w
         AND batch_size IS NOT DISTINCT FROM lag(batch_size) OVER w AS is_copy
  FROM metric_log WINDOW w AS (PARTITION BY log_file ORDER BY line_no)),
k0 AS (SELECT * FROM m WHERE NOT is_copy),
k1 AS (SELECT *, lag(batch_no) OVER w AS pb, lag(ord) OVER w AS po FROM k0 WINDOW w AS (PARTITION BY log_file ORDER BY line_no)),
kept AS (SELECT *, CAST(sum(CASE WHEN pb IS NULL OR batch_no < pb OR (batch_no = pb AND ord <= po) THEN 1 ELSE 0 END)
                    OVER (PARTITION BY log_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS run_no
         FROM k1)
"""

LOG_RUNS_SQL = _KEPT_SQL + """
SELECT line_id, log_file, line_no, run_no, batch_no, classifier, is_eval FROM kept
"""

LEARNING_CURVE_SQL = _KEPT_SQL + """
, v AS (SELECT * FROM kept WHERE accuracy IS NOT NULL AND NOT isnan(accuracy))
SELECT log_file, run_no, classifier, batch_no, accuracy,
       avg(accuracy) OVER w AS moving_accuracy, CAST(count(*) OVER w AS INTEGER) AS n_window
FROM v WINDOW w AS (PARTITION BY log_file, run_no, classifier ORDER BY batch_no RANGE BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

BEST_CLASSIFIER_PER_BATCH_SQL = _KEPT_SQL + """
, v AS (SELECT *, row_number() OVER (PARTITION BY log_file, run_no, batch_no ORDER BY accuracy DESC, ord) AS r,
               count(*) OVER (PARTITION BY log_file, run_no, batch_no) AS c
        FROM kept WHERE accuracy IS NOT NULL AND NOT isnan(accuracy))
SELECT a.log_file, a.run_no, a.batch_no, a.classifier AS best, a.accuracy,
       CASE WHEN a.c > 1 THEN a.accuracy - b.accuracy END AS margin
FROM v a LEFT JOIN v b ON a.log_file = b.log_file AND a.run_no = b.run_no AND a.batch_no = b.batch_no AND b.r = 2
WHERE a.r = 1
"""

CONFUSION_ROLLUP_SQL = _KEPT_SQL + """
, s AS (SELECT log_file, run_no, classifier, count(*) AS n_batches, sum(cm00) AS cm00, sum(cm04) AS cm04,
               sum(cm40) AS cm40, sum(cm44) AS cm44
        FROM kept WHERE is_eval AND cm00 IS NOT NULL AND cm04 IS NOT NULL AND cm40 IS NOT NULL AND cm44 IS NOT NULL
        GROUP BY log_file, run_no, classifier),
r AS (SELECT *, CASE WHEN cm00 + cm04 + cm40 + cm44 > 0 THEN (cm00 + cm44) / (cm00 + cm04 + cm40 + cm44) ELSE 0 END AS accuracy,
             CASE WHEN cm00 + cm04 > 0 THEN cm00 / (cm00 + cm04) ELSE 0 END AS recall_0,
             CASE WHEN cm40 + cm44 > 0 THEN cm44 / (cm40 + cm44) ELSE 0 END AS recall_4,
             CASE WHEN cm00 + cm40 > 0 THEN cm00 / (cm00 + cm40) ELSE 0 END AS precision_0,
             CASE WHEN cm04 + cm44 > 0 THEN cm44 / (cm04 + cm44) ELSE 0 END AS precision_4 FROM s)
SELECT log_file, run_no, classifier, n_batches, cm00, cm04, cm40, cm44, accuracy, recall_0, recall_4, precision_0, precision_4,
       CASE WHEN precision_0 + recall_0 > 0 THEN 2 * precision_0 * recall_0 / (precision_0 + recall_0) END AS f1_0,
       CASE WHEN precision_4 + recall_4 > 0 THEN 2 * precision_4 * recall_4 / (precision_4 + recall_4) END AS f1_4
FROM r
"""

RUN_SUMMARY_SQL = _KEPT_SQL + """
, v AS (SELECT *, CASE WHEN accuracy IS NOT NULL AND NOT isnan(accuracy) THEN accuracy END AS acc FROM kept)
SELECT log_file, run_no, classifier, count(*) AS n_batches,
       arg_min(acc, batch_no) FILTER (WHERE acc IS NOT NULL) AS first_accuracy,
       arg_max(acc, batch_no) FILTER (WHERE acc IS NOT NULL) AS last_accuracy,
       avg(acc) AS mean_accuracy, max(acc) AS max_accuracy,
       avg(f1_0) FILTER (WHERE f1_0 IS NOT NULL AND NOT isnan(f1_0)) AS mean_f1_0,
       avg(f1_4) FILTER (WHERE f1_4 IS NOT NULL AND NOT isnan(f1_4)) AS mean_f1_4
FROM v GROUP BY log_file, run_no, classifier
"""

HASH_WIDTH_REPORT_SQL = _KEPT_SQL + """
, v AS (SELECT * FROM kept WHERE is_eval AND features IS NOT NULL AND accuracy IS NOT NULL AND NOT isnan(accuracy)),
f AS (SELECT *, cm00 IS NOT NULL AND cm04 IS NOT NULL AND cm40 IS NOT NULL AND cm44 IS NOT NULL AS complete FROM v)
SELECT features, classifier, count(*) AS n_lines, avg(accuracy) AS mean_accuracy,
       CASE WHEN sum(CASE WHEN complete THEN cm00 + cm04 + cm40 + cm44 END) > 0
            THEN sum(CASE WHEN complete THEN cm00 + cm44 END) / sum(CASE WHEN complete THEN cm00 + cm04 + cm40 + cm44 END) END
         AS pooled_accuracy
FROM f GROUP BY features, classifier
"""

LOG_CONSISTENCY_SQL = """
WITH m AS (SELECT *, regexp_extract(log_file, '([^/]*)$', 1) LIKE 'eval%' AS is_eval,
                  cm00 + cm04 + cm40 + cm44 AS n FROM metric_log),
e AS (SELECT *,
        batch_size IS NULL OR accuracy IS NULL OR recall_0 IS NULL OR recall_4 IS NULL OR precision_0 IS NULL
          OR precision_4 IS NULL OR (is_eval AND (features IS NULL OR cm00 IS NULL OR cm04 IS NULL OR cm40 IS NULL OR cm44 IS NULL))
          AS truncated,
        n IS NOT NULL AND n > 0 AND (
          coalesce(abs(accuracy - (cm00 + cm44) / n) > 1e-9, false)
          OR coalesce(abs(recall_0 - CASE WHEN cm00 + cm04 > 0 THEN cm00 / (cm00 + cm04) ELSE 0 END) > 1e-9, false)
          OR coalesce(abs(recall_4 - CASE WHEN cm40 + cm44 > 0 THEN cm44 / (cm40 + cm44) ELSE 0 END) > 1e-9, false)
          OR coalesce(abs(precision_0 - CASE WHEN cm00 + cm40 > 0 THEN cm00 / (cm00 + cm40) ELSE 0 END) > 1e-9, false)
          OR coalesce(abs(precision_4 - CASE WHEN cm04 + cm44 > 0 THEN cm44 / (cm04 + cm44) ELSE 0 END) > 1e-9, false))
          AS mismatch
      FROM m)
SELECT line_id, log_file, line_no,
       list_filter(['mismatch', 'truncated'], lambda x: (x = 'mismatch' AND mismatch) OR (x = 'truncated' AND truncated)) AS problems
FROM e WHERE truncated OR mismatch
"""
