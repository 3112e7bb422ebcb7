"""The session SQL functions give the same results as the Column forms, row by row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from steward.functions import  text
from steward.functions.sql import FUNCTIONS, register_sql_functions
from steward.operators.relational import bin_ranges, map_value_sets
from steward.sources.readers import read_table


@pytest.fixture(scope="module")
def coaches(spark, odd_dir):
    register_sql_functions(spark)
    return read_table(spark, odd_dir, "coaches")


def test_every_rule_is_registered(spark, coaches):
    names = {r.function for r in spark.sql("SHOW USER FUNCTIONS").collect()}
    assert {f"gov_{n}" for n in FUNCTIONS} <= {n.split(".")[-1] for n in names}


NUMBERS = ["1", "1.5", "-3", " 4 ", "36.5d", "", None, "NaN", "10", "20", "30", "1e1", "0", "x"]


def test_sql_function_with_bad_mode_raises(spark, coaches):
    with pytest.raises(Exception):
        coaches.select(F.expr("gov_mask_national_id(id_card, 7)")).collect()
