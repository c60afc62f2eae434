"""Map the hand-typed headers in clinicians' CSV spreadsheet exports to registry column names."""

import re
from collections.abc import Sequence

from wardlens.registry import CASE_COLUMNS

# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack space on long notes.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Sheet headers, misspellings included, that differ from registry column names by more than case and punctuation.
SHEET_HEADERS = {
    "case_id": "Case",
    "inflammatory_syndrome": "Systemic Inflammatory Response Syndrome (SISS)",
    "surgery_date": "Date of Surgery",
    "surgery_duration": "Duration Of Surgery",
    "units_during_surgery": "Number of transfused PC during surgery",
    "units_transfused": "Number of ransfused packet cells",
    "emergency_status": "Emergency Status of surgery",
    "anesthesia_way": "Way Of Anesthesia",
    "surgeon_code": "Code of surgeon",
    "ward_floor": "Floor",
    "last_admission_reason": "Reason for last hospital admission",
    "neuro_psych_type": "Type of Neurological/ psychological disease",
    "gastrointestinal_type": "Type of Gastrointestinal Disease",
    "endocrine_type": "Type of Endocrine Disease",
    "cancer_type": "Type of cancer",
    "admission_reason": "Reason of Admission",
    "er_admission": "ER Admission Before Surgery",
    "er_diagnosis": "Diagnosis in ER",
    "imaging_type": "Type of medical Imaging",
    "surgery_subtype": "Sub Type Of The Surgery",
    "surgery_description": "Descriptio Of Surgery",
    "extubation": "Extubation Post OR",
    "diabetes": "DiabetesMellitus",
    "heart_failure": "HF",
    "peripheral_artery_disease": "PAD",
    "neuro_psych_disease": "Neurological/ Psychological disease",
    "cholesterol_drug": "Cholesterol Lowering Drug",
    "diuretic": "Diuratic",
    "transfusion_during_surgery": "Blood Transfusion During Surgery",
    "wound_disruption": "Major wound disruption",
    "site_infection": "Infection of the surgical site",
    "death_in_hospital": "Death post surgery during hospitalization",
    "postop_antibiotics": "Antibiotics Post Operation",
    "postop_anticoagulants": "Anticoagulants Post Operation",
    "postop_analgesics": "Analgesics Post Operation",
    "postop_bleeding": (
        "Bleeding post operation at the site of surgery that requires transfer of >= 4 packet cells"
        " within 72 hrs after surgery"
    ),
    "other_positive_cultures": "Other positive cultures related to surgery",
    "unplanned_icu": "Unplanned transfer to intensive care unit",
    "fluid_collection": "Collection",
    "unplanned_reoperation": "Unplanned return to OR",
    "ventilation_48h": "MV use for 48 hours or more",
    "readmission": "Readmission due to OR",
    "infection_inflammation": "Infection or inflammation",
    "other_hospital_admission": "Admission into other hospital",
    "bun_d1": "BUN day 1 post surgery",
    "na_d1": "Na day 1 post surgery",
    "hb_d1": "HB day 1 post surgery",
    "platelet_d1": "Platelet day 1 post surgery",
    "bun_discharge": "BUN before Discharge",
    "creatinine_discharge": "Creatinine before Discharge",
    "na_discharge": "Na before Discharge",
    "hb_discharge": "HB before discharge",
    "platelet_discharge": "Platelet befor eDischarge",
    "stay_duration": "Duration of hospitalization (days)",
    "icu_duration": "Duration in intensive care unit (days)",
    "blood_loss": "Blood Loss during surgery",
    "cardiac_complication_type": "Type of cardiac Complication",
    "pulmonary_complication_type": "Type of pulmonary complication",
    "renal_complication_type": "Type of renal complication",
    "neurological_complication_type": "Type of nurologic complication",
    "other_complication_type": "Other Type of complication",
    "post_discharge_complication_type": "Type of complication post discharge",
    "stroke_type": "Type of stroke",
    "site_bacteria": "Type of bacteria at the surgical site",
    "blood_bacteria": "Type of bacteria in blood",
    "culture_type": "Type of culture related to surgery",
    "culture_bacteria": "BacteriaTypeRelatedToSurgery",
    "reoperation_reason": "Reason for unplanned return to OR",
}
# Newer sheets use the corrected spelling of this header.
CORRECTED_HEADERS = {"units_transfused": "Number of transfused packet cells"}


def _normalize_header(header: str) -> str:
    return re.sub(r"[\W_]", "", header).lower()


_COLUMN_BY_HEADER = {
    _normalize_header(header): name
    for name in CASE_COLUMNS
    for header in (
        name,
        SHEET_HEADERS.get(name, name),
        CORRECTED_HEADERS.get(name, name),
    )
}


def column_name(header: str) -> str:
    """Return the registry column name for a header, falling back to snake_case for unknown headers."""
    return (
        _COLUMN_BY_HEADER.get(_normalize_header(header))
        or re.sub(r"\W+", "_", header).strip("_").lower()
        or "unnamed"
    )


def column_names(headers: Sequence[str]) -> list[str]:
    """Return the :func:`column_name` of each header, adding a numeric suffix to duplicates so no column is lost."""
    names = []
    for name in map(column_name, headers):
        candidates = (
            name,
            *[f"{name}_{suffix}" for suffix in range(2, len(names) + 2)],
        )
        names.append(
            next(candidate for candidate in candidates if candidate not in names)
        )
    return names
