"""The buyer forecast: its bounds on real-sized logs, and no look into the future."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from eventlytics import jobs
from eventlytics.operators.forecast import buyer_forecast
from eventlytics.operators.validate import valid_events
from eventlytics.sources.tables import read_event_log, table_path


def log(spark, scale="sf0.01"):
    return valid_events(read_event_log(spark, table_path(data_dir(scale), "event_log")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_buyers_score_higher(spark, scale):
    found = buyer_forecast(log(spark, scale), jobs.FORECAST_AT).toPandas()
    bought, others = found.loc[found["bought"], "score"], found.loc[~found["bought"], "score"]
    assert len(bought) >= 30 and found["user_id"].is_unique and found["score"].between(0, 1).all()
    assert sum((bought > s).mean() + (bought == s).mean() / 2 for s in others) / len(others) > 0.7
    assert 0.5 < found["score"].mean() / found["bought"].mean() < 2


def test_rows_unknown_at_the_time_change_no_score(spark):
    ev, at = log(spark), jobs.FORECAST_AT
    unknown = (F.col("event_time") >= F.lit(at)) | (F.col("ingested_at") >= F.lit(at))
    changed = ev.filter(~unknown).unionByName(ev.filter(unknown).withColumn("event_type", F.lit("purchase")).withColumn("user_id", F.lit("u00000001")))
    scores = [{r.user_id: r.score for r in buyer_forecast(rows, at).collect()} for rows in (ev, changed)]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_logs_without_buyers(spark):
    ev = log(spark).filter("event_type = 'page_view'")
    found = buyer_forecast(ev, jobs.FORECAST_AT).collect()
    assert found and len({r.score for r in found}) == 1 and found[0].score < 0.01
    assert buyer_forecast(ev, jobs.FORECAST_AT - dt.timedelta(days=365)).count() == 0
