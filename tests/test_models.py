import json
import os

from parcelflow import jobs


def test_typology_classifier_beats_majority_and_is_saved(spark, sf_mid, scratch_dir):
    path = os.path.join(scratch_dir, "typology")
    preds = jobs.typology_classifier(spark, sf_mid, model_path=path)
    assert preds.where("idmutation % 5 != 0").count() == 0
    assert os.path.isdir(os.path.join(path, "stages"))
    metrics = [json.loads(line) for f in os.listdir(os.path.join(path, "metrics"))
               if f.endswith(".json") for line in open(os.path.join(path, "metrics", f))]
    assert metrics[0]["accuracy"] >= metrics[0]["majority_share"] + 0.05


def test_price_model_predicts_the_test_period(spark, sf_mid, scratch_dir):
    path = os.path.join(scratch_dir, "price")
    preds = jobs.price_model(spark, sf_mid, model_path=path)
    assert preds.where("predicted <= 0").count() == 0
    assert preds.count() > 0
    assert os.path.isdir(os.path.join(path, "stages"))
    assert os.path.isdir(os.path.join(path, "metrics"))
    metrics = spark.read.json(os.path.join(path, "metrics")).first()
    assert metrics.test_rows >= 1000 and metrics.accepted
