from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from razao.operators import categories as cats
from razao.operators import ledger as led
from razao.tables import read_table


def _sum(df, col="value"):
    return df.agg(F.sum(col)).first()[0] or Decimal("0")


@pytest.mark.parametrize("which", ["sf_medium", "odd_dir"])
def test_corrections_and_removals_keep_rows_and_amounts(spark, request, which):
    folder = request.getfixturevalue(which)
    ledger = read_table(spark, folder, "ledger_entries")
    categories = read_table(spark, folder, "categories")
    corrected = led.apply_corrections(ledger, read_table(spark, folder, "category_edits"),
                                      categories)
    removed, kept = cats.remove_categories(ledger, categories,
                                           read_table(spark, folder, "category_requests"))
    for changed in (corrected, removed):
        assert changed.count() == ledger.count()
        assert _sum(changed) == _sum(ledger)
        assert changed.select("id").distinct().count() == ledger.select("id").distinct().count()
    kept_ids = kept.select(F.col("id").alias("category_id"))
    dangling = removed.where(F.col("category_id").isNotNull()).join(
        kept_ids, "category_id", "left_anti")
    assert dangling.count() == 0
