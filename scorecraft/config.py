"""Default constants of the credit-risk domain.

Each operator takes these as keyword parameters, so a different portfolio can
override any of them; these values are the defaults of the deployed scorecard.
"""

import math

# Points scale: points to double the odds, base score and base odds (good:bad).
PDO = 20.0
BASE_SCORE = 600.0
BASE_ODDS = 50.0
FACTOR = PDO / math.log(2.0)
OFFSET = BASE_SCORE - FACTOR * math.log(BASE_ODDS)
PD_CLIP = 1e-9

# Development cohort: vintages and term kept, and the split of vintages.
COHORT_FIRST_VINTAGE = 2012
COHORT_LAST_VINTAGE = 2015
COHORT_TERM_MONTHS = 36
SPLIT_OF_VINTAGE = {2012: "train", 2013: "train", 2014: "valid", 2015: "oot"}
SPLITS = ("train", "valid", "oot")

# Outcome labels: exact, case-sensitive loan_status values.
BAD_STATUSES = ("Charged Off", "Default")
GOOD_STATUSES = ("Fully Paid",)

# The 28 columns of the raw loan export, in export order.
LOAN_COLUMNS = (
    ("id", "string"), ("issue_d", "string"), ("term", "string"), ("loan_status", "string"),
    ("loan_amnt", "double"), ("int_rate", "string"), ("grade", "string"), ("sub_grade", "string"),
    ("emp_title", "string"), ("emp_length", "string"), ("home_ownership", "string"),
    ("annual_inc", "double"), ("verification_status", "string"), ("purpose", "string"),
    ("dti", "double"), ("delinq_2yrs", "double"), ("fico_range_low", "double"),
    ("fico_range_high", "double"), ("inq_last_6mths", "double"), ("open_acc", "double"),
    ("pub_rec", "double"), ("revol_bal", "double"), ("revol_util", "string"),
    ("total_acc", "double"), ("addr_state", "string"), ("recoveries", "double"),
    ("total_pymnt", "double"), ("last_pymnt_d", "string"),
)
LOAN_COLUMN_NAMES = tuple(name for name, _ in LOAN_COLUMNS)

# Application-time fields that may become features, in export order.
FEATURE_CANDIDATES = (
    "loan_amnt", "emp_title", "emp_length", "home_ownership", "annual_inc",
    "verification_status", "purpose", "dti", "delinq_2yrs", "fico_range_low",
    "fico_range_high", "inq_last_6mths", "open_acc", "pub_rec", "revol_bal", "revol_util",
    "total_acc", "addr_state",
)
# Fields known only after origination, or the lender's own pricing: never features.
LEAKY_COLUMNS = (
    "issue_d", "term", "loan_status", "int_rate", "grade", "sub_grade", "recoveries",
    "total_pymnt", "last_pymnt_d",
)
NUMERIC_FEATURES = (
    "loan_amnt", "annual_inc", "dti", "delinq_2yrs", "fico_range_low", "fico_range_high",
    "inq_last_6mths", "open_acc", "pub_rec", "revol_bal", "revol_util", "total_acc",
)
CATEGORICAL_FEATURES = (
    "emp_length", "home_ownership", "verification_status", "purpose", "addr_state",
)
# Count features are left uncapped: their tails are meaningful.
UNCAPPED_FEATURES = ("delinq_2yrs", "inq_last_6mths", "pub_rec")
CAPPED_FEATURES = tuple(c for c in NUMERIC_FEATURES if c not in UNCAPPED_FEATURES)
CAP_QUANTILES = (0.01, 0.99)

# The seven inputs of the deployed scorecard, as an application carries them.
APPLICANT_FEATURES = (
    ("fico_range_low", "double"), ("annual_inc", "double"), ("dti", "double"),
    ("home_ownership", "string"), ("revol_util", "double"), ("inq_last_6mths", "double"),
    ("purpose", "string"),
)
# Inclusive hard bounds of a scoring request's numeric inputs.
APPLICANT_BOUNDS = {
    "fico_range_low": (300.0, 850.0),
    "annual_inc": (0.0, 1e9),
    "dti": (0.0, 999.0),
    "revol_util": (0.0, 500.0),
    "inq_last_6mths": (0.0, 100.0),
}

# Feature selection thresholds.
IV_MIN = 0.02
CORR_MAX = 0.7

# Grades and stability bands.
N_GRADES = 10
PSI_BUCKETS = 10
PSI_STABLE = 0.10
PSI_WARNING = 0.25
SHARE_FLOOR = 1e-6

# Lending policy defaults.
DEFAULT_CUTOFF = 546.0
GRID_POINTS = 101
AVG_LOAN_AMOUNT = 12_000.0
SNAP_WARNING_POINTS = 5.0
KS_TARGET = 0.25
AUC_TARGET = 0.70

# Text feature defaults.
TOP_TITLES = 20
OTHER_CATEGORY = "OTHER"
MISSING_CATEGORY = "MISSING"

# Reasons.
TOP_REASONS = 3
REASON_EPSILON = 1e-8
