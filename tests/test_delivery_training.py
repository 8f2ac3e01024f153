"""Check that the large-table training plan shuffles no string IDs and predicts the same as the small-table plan."""

import re

import pytest

from cartlake.models import delivery
from cartlake.session import settings
from cartlake.workspace import pin
from tests.comparing import executed_plan


@pytest.mark.parametrize(
    "model", [delivery.delivery_days_model, delivery.late_delivery_risk_model]
)
def test_training_shuffles_hashed_ids_without_changing_predictions(
    spark, awkward_tables, monkeypatch, model
):
    plans = []

    def capture_plan_and_pin(df):
        plans.extend([executed_plan(df)] * ("label" in df.columns))
        return pin(df)

    def collect_predictions():
        return {
            order_id: prediction
            for order_id, _, prediction in model(spark, awkward_tables).collect()
        }

    with monkeypatch.context() as patch:
        patch.setattr(delivery, "_with_digests", lambda df, *_: df, raising=False)
        expected = collect_predictions()
    monkeypatch.setattr(delivery, "pin", capture_plan_and_pin)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert expected and collect_predictions() == pytest.approx(expected)
    shuffle_keys = re.findall(
        r"hashpartitioning\(((?:order|seller)_id#\w+)", "\n".join(plans)
    )
    assert shuffle_keys and all(key.endswith("L") for key in shuffle_keys)
