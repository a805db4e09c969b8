"""Tests for deferred parsing: releases validate partially parsed rows and fully parse only retained or duplicate ones."""

import re

import pytest
from pyspark.sql import functions as F

from tests import rows
from tests.comparing import assert_rows_equal
from weirline.config import MODES, Settings
from weirline.operators import adapters
from weirline.plans.publication import DATASET_ONLY
from weirline.plans.release import publish_release
from weirline.plans.snapshot import Snapshot
from weirline.vocabulary import CONTAMINANTS_CATEGORY


@pytest.mark.parametrize("mode", MODES)
def test_deferred_parsing_matches_screened_table(spark, small_dir, mode):
    snapshot = Snapshot.from_tables(spark, small_dir, workbook="reviewed", mode=mode)
    parsed_df = adapters.with_parsed_details(
        snapshot.screened_outline.withColumn("always", F.lit(True)), "always"
    )
    assert_rows_equal(
        parsed_df.select(snapshot.screened.columns),
        snapshot.screened.collect(),
        tolerance=0,
    )


def test_unreviewed_analyte_is_reported_with_its_code(spark, tmp_path):
    raw_df = rows.legacy(spark, {}, *[{"test_name": "New", "test_code": " 0777.0"}] * 2)
    workbook_df = rows.workbook(spark, ("pH", CONTAMINANTS_CATEGORY))
    snapshot = Snapshot(
        raw_df, rows.api(spark), settings=Settings("contaminants"), workbook=workbook_df
    )
    release = publish_release(snapshot, str(tmp_path), DATASET_ONLY)
    assert set(release.failures) == {"unreviewed_analytes"}
    assert_rows_equal(
        release.run.read("unreviewed_analytes"), [("categories", "777", "New", 2)]
    )
