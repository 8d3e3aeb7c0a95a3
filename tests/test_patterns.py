"""The literal pre-check never changes a pattern's answer."""

import pytest
from pyspark.sql import functions as F

from memberlens.config import DIRECT_DEPOSIT_PATTERN, NSF_PATTERN, NSF_STRICT_PATTERN
from memberlens.functions import pattern_found
from tests.conftest import data_dir

# Made-up descriptions exercising Unicode case folding and white space.
TEXTS = [
    "İNSUFFİCİENT FUNDS", "nſf fee", "ınsufficient funds", "TRANSFER",
    "OVERDRAFT FEE", "none", None, "non-sufficient", "NON\nSUFFICIENT", "Direct Dep", "dir dep",
    "ACH  CREDIT", "payroKl", "KNSF", "nsf_fee", "xNSF", "NSF-fee", "DIRDEP", "ach\tcredit",
]
PATTERNS = [DIRECT_DEPOSIT_PATTERN, NSF_PATTERN, NSF_STRICT_PATTERN]


def check(df):
    for pattern in PATTERNS:
        plain = F.coalesce(F.col("d").rlike("(?iUd)" + pattern), F.lit(False))
        bad = df.where(pattern_found(F.col("d"), pattern) != plain).count()
        assert bad == 0, pattern


def test_made_up_texts(spark):
    check(spark.createDataFrame([(t,) for t in TEXTS], "d string"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_descriptions(spark, scale):
    check(spark.read.parquet(data_dir(scale) + "/txns_raw.parquet").select(F.col("Description").alias("d")))
