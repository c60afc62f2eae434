"""Check case and request reports against pandas and plain Python references on the same messy tables."""

import csv
import itertools
import math
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.brute_force import to_yes_indicator
from tests.support import assert_rows
from wardlens import registry
from wardlens.plans import correlations, dashboard, ingest
from wardlens.sources.ward_exports import EXPORT_FIELDS


def _read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def _known(value: float | None) -> float | None:
    return float(value) if value is not None and math.isfinite(value) else None


def _is_yes(answer: str | None) -> bool:
    return (answer or "").lower() in ("yes", "true", "1")


@pytest.fixture(scope="module")
def cases(messy_cases) -> pd.DataFrame:
    flag_groups = registry.FLAG_COUNT_COLUMNS.items()
    return messy_cases.assign(
        **{
            name: messy_cases[list(flags)].map(_is_yes).sum(axis=1)
            for name, flags in flag_groups
        }
    )


@pytest.fixture(scope="module")
def requests(messy_dir) -> list[dict]:
    return list(
        {
            request["request_id"]: request
            for request in _read_records(messy_dir, "risk_requests")
        }.values()
    )


def test_surgeon_outcomes(spark, messy_dir, cases):
    expected = []
    for surgeon, group in cases.groupby("surgeon_code"):
        rates = [
            100 * to_yes_indicator(group[flag]).mean()
            for flag in (registry.TARGET, "death_in_hospital")
        ]
        medians = [
            _known(group[name].dropna().median())
            for name in ("surgery_duration", "stay_duration")
        ]
        surgery_mode = min(group.surgery.mode(), default=None)
        expected.append(
            (
                surgeon,
                len(group),
                *rates,
                *medians,
                group.surgery.nunique(),
                surgery_mode,
            )
        )
    assert_rows(dashboard.surgeon_outcomes(spark, messy_dir), expected)


def test_trend_lines(spark, messy_dir, cases):
    expected = []
    for y, x in [
        ("weight", "height"),
        ("bmi", "age"),
        ("medication_count", "comorbidity_count"),
    ]:
        for gender, group in cases.dropna(subset=[x, y]).groupby("gender"):
            coefficients = (
                np.polyfit(group[x], group[y], 1)
                if group[x].nunique() > 1
                else (None, None)
            )
            r_squared = (
                group[x].corr(group[y]) ** 2
                if min(group[[x, y]].nunique()) > 1
                else None
            )
            expected.append((y, x, gender, len(group), *coefficients, r_squared))
    assert_rows(dashboard.trend_lines(spark, messy_dir), expected)


def test_themed_blocks(spark, messy_dir, cases):
    encoded = cases.assign(
        **cases[list(registry.FLAGS)].map(_is_yes).astype(int)
    ).select_dtypes("number")
    themes = {
        "demographic": "^(age|weight|height|bmi)$",
        "history": "hypertension|diabetes|cad|copd|ckd|comorbidity",
        "outcome": "complication|death|readmission|duration",
    }
    expected = []
    for theme, pattern in themes.items():
        for a, b in itertools.combinations(
            encoded.filter(regex=pattern).columns[:10], 2
        ):
            complete_pairs = encoded[[a, b]].dropna()
            expected.append(
                (
                    theme,
                    a,
                    b,
                    len(complete_pairs),
                    _known(complete_pairs.corr().at[a, b]),
                )
            )
    assert_rows(correlations.themed_blocks(spark, messy_dir), expected)


def test_coerce_export_numbers(spark, messy_dir):
    def parse_number(text: str) -> float | None:
        return (
            _known(float(text))
            if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.A)
            else None
        )

    accepted_ids = {
        row.line_id
        for row in ingest.load_registry_export(spark, messy_dir)
        .where("accepted")
        .collect()
    }
    lines = [
        line
        for line in _read_records(messy_dir, "export_lines")
        if line["line_id"] in accepted_ids
    ]
    line_ids = [line["line_id"] for line in lines]
    reader = csv.reader(line["line_text"] for line in lines)
    raw = pd.DataFrame(list(reader), line_ids, list(EXPORT_FIELDS))
    numeric = (
        raw[[name for name in EXPORT_FIELDS if name in registry.MEASURES]]
        .map(parse_number)
        .astype(float)
    )
    imputed = numeric.fillna(numeric.median().fillna(0))
    expected = pd.concat(
        [raw.case_id.astype(int), imputed, numeric.isna().sum(axis=1)], axis=1
    )
    assert_rows(ingest.coerce_export_numbers(spark, messy_dir), expected.itertuples())
