"""Use the saved models to simulate each zone's output under alternative market conditions."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.jobs.forecasting import load_models
from wattloom.models.forests import predict
from wattloom.operators.joins import join_lookup
from wattloom.operators.register import normalize_names
from wattloom.schemas import (
    FEATURES,
    RENEW_TOTAL,
    STUDY,
    SUBSTATION,
    SUBSTATION_HOUR,
    TARGET,
    TIME,
)
from wattloom.sources.storage import materialize


class Adjustment(NamedTuple):
    """A linear feature adjustment, `factor * feature + offset`. Nulls are preserved."""

    factor: float = 1.0
    offset: float = 0.0


Scenario = Mapping[str, Adjustment]

BASE_SCENARIO = "base"
SCENARIOS = {
    "tight": {
        "zonal_demand": Adjustment(1.1),
        "lmp": Adjustment(offset=10),
        "zonal_lmp": Adjustment(offset=10),
    },
    "low_renewables": {RENEW_TOTAL: Adjustment(0.5)},
}


def _apply_scenario(name: str, scenario: Scenario) -> Column:
    if unknown := sorted(scenario.keys() - set(FEATURES)):
        raise ValueError(
            f"scenario {name} adjusts unknown features: {', '.join(unknown)}"
        )
    adjustments = {feature: scenario.get(feature, Adjustment()) for feature in FEATURES}
    features = (
        (F.col(feature) * factor + offset).alias(feature)
        for feature, (factor, offset) in adjustments.items()
    )
    return F.struct(F.lit(name).alias("scenario"), *features)


def simulate_scenarios(
    df: DataFrame,
    register: DataFrame,
    model_folder: str,
    scenarios: Mapping[str, Scenario] = SCENARIOS,
) -> DataFrame:
    """Score the study rows under each scenario and the unadjusted `base` scenario, and aggregate by zone.

    Returns `n_substations`, `actual_mw`, `simulated_mw` and `change_mw` (relative to `base`) per scenario,
    zone and time. Rows without a saved model are dropped. Each substation is counted once per hour, using
    its first study and its first zone, or `unknown` if it has no zone. No models are trained.
    """
    if scenarios.get(BASE_SCENARIO):
        raise ValueError(
            f"the scenario {BASE_SCENARIO} is what the others are compared with, and cannot change anything"
        )
    scenario_structs = [
        _apply_scenario(name, scenario)
        for name, scenario in {BASE_SCENARIO: {}, **scenarios}.items()
    ]
    models = load_models(df.sparkSession, model_folder)
    zones = (
        normalize_names(register)
        .groupBy(SUBSTATION)
        .agg(F.min("zone_id").alias("zone_id"))
    )
    first_study_exprs = (
        F.min_by(name, STUDY).alias(name) for name in (STUDY, TARGET, *FEATURES)
    )
    input_df = (
        df.join(models, STUDY, "left_semi")
        .groupBy(SUBSTATION_HOUR)
        .agg(*first_study_exprs)
    )
    input_df = materialize(
        join_lookup(input_df, zones, SUBSTATION, "left").fillna("unknown", "zone_id"),
        "simulated",
    )
    base_mw = F.max(
        F.when(F.col("scenario") == BASE_SCENARIO, F.col("simulated_mw"))
    ).over(Window.partitionBy("zone_id", TIME))
    return (
        predict(
            input_df.select(
                STUDY, TIME, "zone_id", TARGET, F.inline(F.array(*scenario_structs))
            ),
            models,
        )
        .groupBy("scenario", "zone_id", TIME)
        .agg(
            F.count("*").alias("n_substations"),
            F.sum(TARGET).alias("actual_mw"),
            F.sum("prediction").alias("simulated_mw"),
        )
        .withColumn("change_mw", F.col("simulated_mw") - base_mw)
    )
