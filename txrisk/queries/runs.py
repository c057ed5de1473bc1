"""Full and partial pipeline runs starting from the raw transactions."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.randomness import DEFAULT_SEED
from txrisk.models.tuning import FULL_BUDGET, SearchBudget
from txrisk.plans.run import artifact_inventory, run_predictions, run_steps
from txrisk.queries.inputs import raw_transactions
from txrisk.sources.workspace import Workspace


def run_all_steps(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    budget: SearchBudget = FULL_BUDGET,
) -> DataFrame:
    """Train, freeze, evaluate and explain a model from raw data and return per-row predictions."""
    workspace = Workspace.scratch(spark, "run")
    run_steps(raw_transactions(spark, data_dir), workspace, seed, budget)
    return run_predictions(workspace)


def resume_from_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only cleaning, resume through the split step, rerun that step and list the artifacts."""
    workspace = Workspace.scratch(spark, "resume")
    run_steps(raw_transactions(spark, data_dir), workspace, only="02")
    run_steps(None, workspace, first="03", last="04")
    run_steps(None, workspace, only="04")
    return artifact_inventory(workspace)
