"""Test multi-step jobs when all executor-local data is lost after each step."""

import pytest

from hexloom.queries import all_queries
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "name",
    ["function_view", "token_balance_history", "decoded_calls", "transfer_graph_rank"],
)
def test_results_match_model_after_executor_loss(
    spark, awkward_dir, awkward_model, losses, name
):
    assert_same_rows(
        all_queries()[name](spark, awkward_dir), getattr(awkward_model, name)()
    )
    assert losses
