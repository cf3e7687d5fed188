"""Tests for scoring new listings, the yearly backtest and the scenario sweep."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from openbell.plans import master, models
from openbell.plans.features import FeatureSettings, build_feature_table
from openbell.sources.scratch import stage


def deals_of(tables):
    return master.with_text_paths(
        master.build_deals(tables["listings"]), tables["prospectus_files"]
    )


@pytest.mark.parametrize(
    "options", [{"lookback": 0}, {"hot_quantile": 2}, {"ngram_range": (2, 1)}]
)
def test_rejects_invalid_feature_settings(options):
    with pytest.raises(ValueError, match="Impossible"):
        FeatureSettings(**options)
