"""Tests for column pruning, which limits the cost of copying and storing wide rows."""

from tests.support import assert_same_rows
from wardlens.plans import panels
from wardlens.sources.releases import publish
from wardlens.sources.tables import SURGICAL_CASES


def _generate_cases(spark, num_rows=40):
    """Generate synthetic cases with every registry column populated, except for a null weight in every seventh row."""
    templates = {
        "bigint": "id",
        "double": "CAST(60 + id * {place} % 23 AS double)",
        "string": "element_at(array('yes', 'No', 'no'), CAST(1 + (id + {place}) % 3 AS int))",
        "timestamp_ntz": "timestampadd(DAY, id + {place}, TIMESTAMP_NTZ '2024-01-01')",
    }
    columns = {
        name: templates[dtype].format(place=i)
        for i, (name, dtype) in enumerate(SURGICAL_CASES.columns.items())
    }
    columns |= {"weight": "IF(id % 7 = 0, NULL, 60D + id)", "height": "150D + id"}
    return spark.range(num_rows, numPartitions=2).selectExpr(
        *[f"{expr} AS {name}" for name, expr in columns.items()]
    )


def test_select_panel_columns_prunes_only_unused_columns(spark):
    cases = _generate_cases(spark)
    pruned_df = panels.select_panel_columns(cases)
    assert not {
        "sepsis",
        "copd",
        "graft_rejection",
        "bun_d1",
        "hb_discharge",
        "surgery_date",
    } & set(pruned_df.columns)
    for panel in (
        panels.flag_prevalence,
        panels.key_figures,
        panels.rates_by_group,
        panels.labs_long,
    ):
        assert_same_rows(panel(pruned_df).collect(), panel(cases).collect())
