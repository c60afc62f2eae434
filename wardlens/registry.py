"""Surgical registry columns, grouped by role, and their valid clinical ranges.

Operators take column names as arguments; the jobs in ``plans`` and ``streaming`` pass in these constants.
Every group lists its columns in table order.
"""

CASE_ID = "case_id"
TARGET = "complication_post_surgery"

IDENTITY_COLUMNS = (
    "patient_name",
    "id_number",
    "phone_number",
    "descriptions",
    "inflammatory_syndrome",
)
NOTE_COLUMNS = ("physician_name", "pathology_description")
FREE_TEXT_COLUMNS = ("descriptions", "pathology_description")
DATE_COLUMNS = ("admission_date", "surgery_date")

# Predictors: available by the end of surgery.
BODY_MEASURES = ("weight", "height", "bmi")
PRE_OP_LABS = ("pre_bun", "pre_creatinine", "pre_na", "pre_hb", "pre_platelet")
REQUEST_NUMBERS = ("age", *BODY_MEASURES, *PRE_OP_LABS, "surgery_duration")
PREDICTOR_NUMBERS = (*REQUEST_NUMBERS, "units_during_surgery", "units_transfused")
NOMINAL_COLUMNS = (
    "gender",
    "governorate",
    "marital_status",
    "insurance",
    "bmi_category",
    "blood_group",
    "smoking_status",
    "emergency_status",
    "anesthesia_type",
    "anesthesia_way",
)
DETAIL_COLUMNS = (
    "surgeon_code",
    "ward_floor",
    "last_admission_reason",
    "neuro_psych_type",
    "gastrointestinal_type",
    "endocrine_type",
    "cancer_type",
    "other_history",
    "admission_reason",
    "icd10",
    "er_admission",
    "er_diagnosis",
    "radiology",
    "imaging_type",
    "imaging_diagnosis",
    "surgery",
    "surgery_subtype",
    "surgery_description",
    "extubation",
    "pathology_findings",
)
HISTORY_FLAGS = (
    "hypertension",
    "diabetes",
    "dyslipidemia",
    "cad_history",
    "heart_failure",
    "open_heart_surgery",
    "afib_tachycardia",
    "peripheral_artery_disease",
    "copd",
    "ckd",
    "dialysis",
    "neuro_psych_disease",
    "gastrointestinal_disease",
    "endocrine_disease",
    "cancer",
    "allergy",
)
MEDICATION_FLAGS = (
    "current_medication",
    "antihypertensive",
    "antiplatelets",
    "anticoagulant",
    "antidiabetic",
    "thyroidal_medication",
    "antipsychotic",
    "betablocker",
    "cholesterol_drug",
    "diuretic",
    "other_medication",
)
PREDICTOR_TEXT = (*NOMINAL_COLUMNS, *DETAIL_COLUMNS)
PREDICTOR_FLAGS = (*HISTORY_FLAGS, *MEDICATION_FLAGS, "transfusion_during_surgery")
PREDICTORS = (*PREDICTOR_NUMBERS, *PREDICTOR_TEXT, *PREDICTOR_FLAGS)

# Outcomes: available only after surgery.
OUTCOME_FLAGS = ("complication_during_surgery", TARGET)
COMPLICATION_FLAGS = (
    "cardiac_complication",
    "pulmonary_complication",
    "renal_complication",
    "neurological_complication",
    "stroke",
    "coma",
    "wound_disruption",
    "site_infection",
    "bacteremia",
    "sepsis",
    "septic_shock",
)
STAY_FLAGS = (
    "death_in_hospital",
    "postop_antibiotics",
    "postop_anticoagulants",
    "postop_analgesics",
    "postop_bleeding",
    "other_positive_cultures",
    "unplanned_icu",
    "fluid_collection",
    "unplanned_reoperation",
    "unplanned_intubation",
    "ventilation_48h",
    "graft_rejection",
)
FOLLOW_UP_FLAGS = (
    "complication_post_discharge",
    "er_visit",
    "readmission",
    "infection_inflammation",
    "redo_surgery",
    "other_hospital_admission",
    "death_post_discharge",
)
DAY_1_LABS = ("bun_d1", "creatinine_d1", "na_d1", "hb_d1", "platelet_d1")
DISCHARGE_LABS = (
    "bun_discharge",
    "creatinine_discharge",
    "na_discharge",
    "hb_discharge",
    "platelet_discharge",
)
STAY_MEASURES = ("stay_duration", "icu_duration", "urine_output", "blood_loss")
OUTCOME_TEXT = (
    "tumor_category",
    "cardiac_complication_type",
    "pulmonary_complication_type",
    "renal_complication_type",
    "neurological_complication_type",
    "other_complication_type",
    "post_discharge_complication_type",
    "stroke_type",
    "site_bacteria",
    "blood_bacteria",
    "culture_type",
    "culture_bacteria",
    "reoperation_reason",
)

FLAGS = (
    *PREDICTOR_FLAGS,
    *OUTCOME_FLAGS,
    *COMPLICATION_FLAGS,
    *STAY_FLAGS,
    *FOLLOW_UP_FLAGS,
    "answered_call",
)
MEASURES = (*PREDICTOR_NUMBERS, *DAY_1_LABS, *DISCHARGE_LABS, *STAY_MEASURES)
CASE_COLUMNS = (
    CASE_ID,
    *IDENTITY_COLUMNS,
    *NOTE_COLUMNS,
    *DATE_COLUMNS,
    *PREDICTOR_NUMBERS,
    *PREDICTOR_TEXT,
    *FLAGS,
    *DAY_1_LABS,
    *DISCHARGE_LABS,
    *STAY_MEASURES,
    *OUTCOME_TEXT,
)
FOLLOW_UP_COLUMNS = (*FOLLOW_UP_FLAGS, "post_discharge_complication_type")
SPARSE_COLUMNS = (
    "bun_discharge",
    "creatinine_discharge",
    "na_discharge",
    "urine_output",
    "blood_loss",
    "tumor_category",
)

# Columns derived during cleaning, and their source columns.
COUNTED_MEDICATIONS = tuple(
    name for name in MEDICATION_FLAGS if "medication" in name or "drug" in name
)
COMPLICATION_COLUMNS = tuple(
    name for name in CASE_COLUMNS if "complication" in name and "discharge" not in name
)
FLAG_COUNT_COLUMNS = {
    "comorbidity_count": HISTORY_FLAGS,
    "medication_count": COUNTED_MEDICATIONS,
    "complication_count": COMPLICATION_COLUMNS,
}
LAB_DELTAS = {
    "creatinine_delta_d1": ("pre_creatinine", "creatinine_d1"),
    "na_delta_d1": ("pre_na", "na_d1"),
    "hb_delta_d1": ("pre_hb", "hb_d1"),
}
LAB_PANELS = {
    "has_pre_labs": PRE_OP_LABS,
    "has_post_labs": DAY_1_LABS,
    "has_discharge_labs": DISCHARGE_LABS,
}
SUBSET_FLAGS = {
    "pre_labs": "has_pre_labs",
    "post_labs": "has_post_labs",
    "discharge_labs": "has_discharge_labs",
    "followup": "follow_up_available",
}
OUTLIER_MEASURES = (*BODY_MEASURES, "stay_duration")
DERIVED_PREDICTORS = ("comorbidity_count", "medication_count", "wait_days")

REQUEST_FIELDS = (
    *DATE_COLUMNS,
    *REQUEST_NUMBERS,
    *NOMINAL_COLUMNS,
    *PREDICTOR_FLAGS,
    *DERIVED_PREDICTORS,
)

# Inclusive bounds for medically possible values and for request form validation.
MEDICAL_RANGES = {
    "age": (0, 120),
    "weight": (20, 300),
    "height": (100, 250),
    "bmi": (10, 60),
}
REQUEST_BOUNDS = {
    "age": (0, 120),
    "height": (100, 250),
    "weight": (20, 300),
    "pre_bun": (0, 100),
    "pre_na": (100, 160),
    "pre_hb": (5, 20),
    "pre_platelet": (0, 1000),
    "pre_creatinine": (0, 10),
    "surgery_duration": (0, 1000),
    "wait_days": (0, 365),
}
