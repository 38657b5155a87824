"""A verdict model over the 23 native features (Spark MLlib).

Labels come from analyst verdicts: per exact domain, the verdict with the latest
``labeled_at`` (ties to the greater ``verdict_id``). Features are the native values of
each labelled domain; a NULL feature becomes 0 plus a missing-value indicator, so the
model can learn from absence (no crawl, no registration) instead of dropping rows.

About a fifth of the labelled domains are held out by a seeded hash of the domain, which
is random with respect to the label but reproducible from run to run. The model is a
gradient-boosted tree ensemble, saved as a ``PipelineModel`` for scoring jobs to load.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsignals.catalog import CATALOG
from domainsignals.session import checkpointed

HOLDOUT_PERCENT = 20
SPLIT_SEED = 17


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """``(domain, label)``: the latest verdict per exact domain."""
    latest = F.max(F.struct("labeled_at", "verdict_id", "malicious")).alias("v")
    return verdicts.groupBy("domain").agg(latest).select("domain", F.col("v.malicious").cast("double").alias("label"))


def in_holdout(domain) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(SPLIT_SEED), domain), F.lit(100)) < HOLDOUT_PERCENT


def model_inputs(wide: DataFrame, names=CATALOG) -> DataFrame:
    """Wide features with NULLs replaced by 0 and a ``<name>_missing`` indicator each."""
    cols = [F.col("domain")]
    for n in names:
        cols.append(F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n))
        cols.append(F.col(n).isNull().cast("double").alias(f"{n}_missing"))
    rest = [c for c in wide.columns if c not in set(names) | {"domain"}]
    return wide.select(*cols, *rest)


def _pipeline(names=CATALOG) -> Pipeline:
    inputs = [c for n in names for c in (n, f"{n}_missing")]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=3, stepSize=0.1, seed=SPLIT_SEED)
    return Pipeline(stages=[assembler, gbt])


def train(labelled_wide: DataFrame, model_path: str) -> DataFrame:
    """Train on the non-held-out rows, save the model, and report held-out quality.

    ``labelled_wide`` holds ``domain``, ``label`` and the 23 features. Returns
    ``(metric, value)`` rows ``auc_holdout``, ``train_rows`` and ``holdout_rows``.
    """
    # Materialize the feature table once in the shared checkpoint folder: fitting,
    # evaluation and the counts below all read it, and the lineage stops here.
    data = model_inputs(labelled_wide).withColumn("holdout", in_holdout(F.col("domain"))).transform(checkpointed)
    train_set = data.where(~F.col("holdout"))
    test_set = data.where(F.col("holdout"))
    model = _pipeline().fit(train_set)
    model.write().overwrite().save(model_path)
    scored = model.transform(test_set)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    counts = data.agg(F.count(F.when(~F.col("holdout"), 1)).alias("t"), F.count(F.when(F.col("holdout"), 1)).alias("h"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit("auc_holdout").alias("metric"), F.lit(float(auc)).alias("value")),
        F.struct(F.lit("train_rows").alias("metric"), F.col("t").cast("double").alias("value")),
        F.struct(F.lit("holdout_rows").alias("metric"), F.col("h").cast("double").alias("value")))))


def score(wide: DataFrame, model_path: str) -> DataFrame:
    """``(domain, score)``: the saved model's probability that each domain is malicious."""
    model = PipelineModel.load(model_path)
    scored = model.transform(model_inputs(wide))
    return scored.select("domain", vector_to_array("probability").getItem(1).alias("score"))
