"""Evaluation of stored model runs: one row per run of each metric over its held-out loans.

The scored table holds, per run and scored loan, the true label, the predicted label and the
model's class vectors. A run's score is P(default) when a probability exists, else the SVM
margin (element 1 of the raw prediction).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.functions.columns import run_score, total_money
from loanlab.operators import metrics
from loanlab.operators.calibration import calibrated_scores
from loanlab.operators.dedup import deduplicate
from loanlab.operators.filters import drop_incomplete, equality_filter
from loanlab.plans.analysis import COMPLETE_LOAN_ROWS_SQL
from loanlab.plans.features import MODEL_INPUTS
from loanlab.schema import LABEL
from loanlab.sources.tables import holdout_scores, loan_records

RUN = ["run_name"]
OUTCOMES = ["tp", "fp", "fn", "tn"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_scores(spark, data_dir).select(
        "run_name", "loan_id", F.col("is_default").alias("label"), "prediction",
        run_score().alias("score"),
    )


def positive_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(default) of each scored row: element 1 of the probability vector, null without one."""
    return holdout_scores(spark, data_dir).select(
        "run_name", "loan_id", "is_default", F.get(F.col("probability"), 1).alias("score")
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_scored(spark, data_dir), RUN)


def _metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    counts = metrics.threshold_metrics(metrics.confusion_counts(_scored(spark, data_dir), RUN))
    return counts.select("run_name", name)


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric(spark, data_dir, "accuracy")


def precision_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric(spark, data_dir, "precision")


def recall_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric(spark, data_dir, "recall")


def f1_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metric(spark, data_dir, "f1")


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_scored(spark, data_dir), RUN)


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binned_roc_auc(_scored(spark, data_dir), RUN, num_bins=1000)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(_scored(spark, data_dir), RUN)


def holdout_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_metrics(_scored(spark, data_dir), RUN)


def best_threshold_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score threshold of each run with the highest F1 for defaults."""
    return metrics.best_threshold(_scored(spark, data_dir), RUN)


def outcome_amounts(scored: DataFrame, loans: DataFrame) -> DataFrame:
    """Money behind the hits and misses of each run.

    ``scored``: ``run_name, loan_id, label, prediction``; ``loans``: one row per ``loan_id`` with ``lent``
    and ``interest_due``. Four rows per run, one for each ``outcome``, with the ``scored`` rows and the sums of
    their loans' amounts; null and NaN amounts, and scores without a loan, add nothing.
    """
    outcome = F.concat(F.when(F.col("label") == F.col("prediction"), "t").otherwise("f"),
                       F.when(F.col("prediction") == 1, "p").otherwise("n"))
    amounts = loans.select("loan_id", *[F.nanvl(c, F.lit(None)).alias(c) for c in ("lent", "interest_due")])
    rows = scored.join(amounts, "loan_id", "left").withColumn("outcome", outcome)
    sums = rows.groupBy("run_name", "outcome").agg(
        F.count("*").alias("scored"), F.sum("lent").alias("lent"), F.sum("interest_due").alias("interest_due"))
    every = scored.select("run_name").distinct().select("run_name", F.explode(F.array(*map(F.lit, OUTCOMES))).alias("outcome"))
    return every.join(sums, ["run_name", "outcome"], "left").fillna(0, ["scored", "lent", "interest_due"])


def holdout_money_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts lent and interest due behind each run's true and false positives and negatives."""
    loans = loan_records(spark, data_dir).select("loan_id", F.col("total_loan").alias("lent"), total_money().alias("interest_due"))
    return outcome_amounts(_scored(spark, data_dir), deduplicate(loans, "loan_id"))


def calibrated_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default probability that each score of a run stands for among complete loans.

    Forests fitted on resampled loans overstate the risk, and the SVM gives margins only.
    """
    complete = drop_incomplete(loan_records(spark, data_dir), MODEL_INPUTS)
    share = complete.agg(F.avg((F.col(LABEL) == 1).cast("int")))
    return calibrated_scores(_scored(spark, data_dir), share, "run_name")


def svm_true_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows of the SVM run that are true positives, kept by an equality filter."""
    rows = holdout_scores(spark, data_dir).select("run_name", "loan_id", "is_default", "prediction")
    return equality_filter(rows, run_name="svm_all", prediction=1.0, is_default=1)


# --- the same results stated in SQL (DuckDB) ----------------------------------------------------------------

_SCORED_SQL = """(SELECT run_name, loan_id, is_default AS label, prediction,
  CASE WHEN probability IS NOT NULL THEN probability[2] ELSE raw_prediction[2] END AS score
  FROM holdout_scores)"""

CONFUSION_COUNTS_SQL = f"""
SELECT run_name,
  CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn
FROM {_SCORED_SQL} GROUP BY run_name
"""

_RATES_SQL = f"""(SELECT run_name, tp, fp, fn, tn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END AS recall,
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn)::DOUBLE END AS accuracy,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn)::DOUBLE END AS f1
  FROM ({CONFUSION_COUNTS_SQL}))"""

ACCURACY_BY_RUN_SQL = f"SELECT run_name, accuracy FROM {_RATES_SQL}"
PRECISION_BY_RUN_SQL = f"SELECT run_name, precision FROM {_RATES_SQL}"
RECALL_BY_RUN_SQL = f"SELECT run_name, recall FROM {_RATES_SQL}"
F1_BY_RUN_SQL = f"SELECT run_name, f1 FROM {_RATES_SQL}"

ROC_AUC_BY_RUN_SQL = f"""
WITH s AS (SELECT run_name, score, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label = 0) AS neg
           FROM {_SCORED_SQL} WHERE score IS NOT NULL GROUP BY run_name, score),
c AS (SELECT *, sum(neg) OVER (PARTITION BY run_name ORDER BY score
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg FROM s)
SELECT run_name, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
  ELSE sum(pos * (cum_neg - neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
FROM c GROUP BY run_name
"""

ROC_CURVE_POINTS_SQL = f"""
WITH s AS (SELECT run_name, score, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label = 0) AS neg
           FROM {_SCORED_SQL} WHERE score IS NOT NULL GROUP BY run_name, score),
c AS (SELECT *, sum(pos) OVER w AS ge_pos, sum(neg) OVER w AS ge_neg,
             sum(pos) OVER (PARTITION BY run_name) AS p, sum(neg) OVER (PARTITION BY run_name) AS n
      FROM s WINDOW w AS (PARTITION BY run_name ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_name, CAST(score AS DOUBLE) AS threshold, ge_pos / p::DOUBLE AS tpr, ge_neg / n::DOUBLE AS fpr
FROM c WHERE p > 0 AND n > 0
"""

HOLDOUT_METRICS_BY_RUN_SQL = f"""
SELECT r.run_name, CAST(tp + fp + fn + tn AS BIGINT) AS n, tp, fp, fn, tn,
       precision, recall, accuracy, f1, a.auc
FROM {_RATES_SQL} r LEFT JOIN ({ROC_AUC_BY_RUN_SQL}) a ON r.run_name = a.run_name
"""

POSITIVE_SCORE_SQL = """
SELECT run_name, loan_id, is_default, probability[2] AS score FROM holdout_scores
"""

MATCHING_ROWS_FILTER_SQL = """
SELECT run_name, loan_id, is_default, prediction FROM holdout_scores
WHERE run_name = 'svm_all' AND prediction = 1.0 AND is_default = 1
"""

BEST_THRESHOLD_BY_RUN_SQL = f"""
WITH s AS (SELECT run_name, CAST(score AS DOUBLE) AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS n
           FROM {_SCORED_SQL} WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY run_name, score),
c AS (SELECT run_name, threshold, sum(pos) OVER w AS tp, sum(n) OVER w AS chosen, sum(pos) OVER (PARTITION BY run_name) AS p
      FROM s WINDOW w AS (PARTITION BY run_name ORDER BY threshold DESC)),
r AS (SELECT run_name, threshold, tp / chosen::DOUBLE AS precision, CASE WHEN p = 0 THEN 0 ELSE tp / p::DOUBLE END AS recall,
             2 * tp / (chosen + p)::DOUBLE AS f1 FROM c)
SELECT run_name, threshold, precision, recall, f1 FROM r
QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY f1 DESC, threshold DESC) = 1
"""

HOLDOUT_MONEY_BY_OUTCOME_SQL = """
WITH loans AS (SELECT loan_id, any_value(total_loan) AS lent,
                      any_value(year_of_loan * 12.0::DOUBLE * monthly_payment - total_loan) AS due FROM loan_records GROUP BY loan_id),
s AS (SELECT run_name, lent, due, CASE WHEN is_default = 1 THEN if(prediction = 1, 'tp', 'fn') ELSE if(prediction = 1, 'fp', 'tn') END AS outcome
      FROM holdout_scores LEFT JOIN loans USING (loan_id))
SELECT run_name, o.outcome, CAST(count(*) FILTER (WHERE s.outcome = o.outcome) AS BIGINT) AS scored,
  coalesce(sum(lent) FILTER (WHERE s.outcome = o.outcome AND NOT isnan(lent)), 0) AS lent,
  coalesce(sum(due) FILTER (WHERE s.outcome = o.outcome AND NOT isnan(due)), 0) AS interest_due
FROM s, (VALUES ('tp'), ('fp'), ('fn'), ('tn')) AS o(outcome) GROUP BY run_name, o.outcome
"""

# The mean of the scores from a to b, its least value over all b from i on, and the highest of those over all a up to i.
CALIBRATED_DEFAULT_PROBABILITY_SQL = f"""
WITH share AS (SELECT avg(is_default) AS d FROM ({COMPLETE_LOAN_ROWS_SQL})),
s AS (SELECT run_name, CAST(score AS DOUBLE) AS score, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos
      FROM {_SCORED_SQL} WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY run_name, score),
c AS (SELECT *, sum(pos) OVER upto AS hits, sum(n - pos) OVER upto AS misses, row_number() OVER upto AS i
      FROM s WINDOW upto AS (PARTITION BY run_name ORDER BY score)),
t AS (SELECT run_name, any_value(d) / nullif(sum(pos), 0) AS per_hit, (1 - any_value(d)) / nullif(sum(n - pos), 0) AS per_miss
      FROM s, share GROUP BY run_name),
spans AS (SELECT run_name, a.i AS a, b.i AS b, (b.hits - a.hits + a.pos) * per_hit AS hit,
                 (b.misses - a.misses + a.n - a.pos) * per_miss AS miss
          FROM c AS a JOIN c AS b USING (run_name) JOIN t USING (run_name) WHERE a.i <= b.i),
least AS (SELECT run_name, b AS i, min(hit / (hit + miss)) OVER (PARTITION BY run_name, a ORDER BY b DESC) AS mean FROM spans)
SELECT run_name, score, n, max(mean) AS probability FROM least JOIN c USING (run_name, i) GROUP BY run_name, score, n
"""
