"""The verdict model: held-out quality, a saved model, and scores for new domains."""

import os

from domainsignals import jobs
from domainsignals.session import new_run_dir
from tests.conftest import data_root


def test_train_save_load_and_score(spark):
    base = os.path.join(data_root(), "sf0.1")
    path = f"{new_run_dir(spark, 'model-test')}/model"
    metrics = {r.metric: r.value for r in jobs.train_risk_model(spark, base, path).collect()}
    assert metrics["auc_holdout"] >= 0.75
    labelled = jobs.Tables(spark, base).verdicts.select("domain").distinct().count()
    assert metrics["train_rows"] + metrics["holdout_rows"] == labelled
    scores = jobs.score_new_domains(spark, base, path)
    stats = scores.selectExpr("count(*) AS n", "min(score) AS lo", "max(score) AS hi").first()
    assert stats.n == jobs.new_domains(spark, base).count()
    assert 0.0 <= stats.lo <= stats.hi <= 1.0
