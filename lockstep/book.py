"""Column definitions and commonly used periods, segments and feature sets for the rate-lock dataset."""

from dataclasses import replace

from lockstep.study import TEST, TRAIN, Period, Study

# Candidate features for a loan-closing model, in table order.
CANDIDATE_FEATURES = (
    "banker_performance",
    "borrowerage",
    "creditscore",
    "dti",
    "haspropertyinspectwaiver",
    "highltv",
    "interestrate",
    "iscondopropertytype",
    "ispudpropertytype",
    "issingleborrower",
    "issinglepropertytype",
    "istenureover10",
    "ltv",
    "nocashamt",
    "nothasappraisalvalue",
    "requiredpts",
    "retentionclient",
    "selfemployflg",
    "status_age_businessdays",
    "status_age_zeronotsuspense",
    "hassuspense",
    "appraisalvalue",
    "isqlms",
    "ispurchaseloan",
    "isforward",
    "isrelo",
    "cashout",
    "statusgroup_split35___approved_appraised",
    "statusgroup_split35___folder",
    "statusgroup_split35___prefolder",
    "statusgroup_split35___signoff",
    "statusgroup_split35___suspense",
    "suspensereason_ana",
    "suspensereason_ana_zero",
    "suspensereason_collateral",
    "suspensereason_collateral_zero",
    "suspensereason_title_zero",
    "suspensereason_income",
    "tenure",
    "timesinsuspense",
    "log_income",
    "log_totinsuramt",
    "loantype_va",
    "streamlineflag",
    "loantype___fhafixed",
)

# Non-feature columns included in every cohort.
PASS_THROUGH_COLUMNS = (
    "observation_dt",
    "loannumber",
    "hedgestatus",
    "submodel",
    "loanlevel_score",
)

# Columns that a segment filter may compare with string and numeric literals, respectively.
SEGMENT_STRING_COLUMNS = ("hedgegroup", "submodel", "status", "hedgestatus")
SEGMENT_NUMERIC_COLUMNS = ("noappraisalrequired", *CANDIDATE_FEATURES)

# Continuous and count features. All other candidates are 0/1 flags.
CONTINUOUS_FEATURES = (
    "banker_performance",
    "borrowerage",
    "creditscore",
    "dti",
    "interestrate",
    "ltv",
    "requiredpts",
    "status_age_businessdays",
    "appraisalvalue",
    "tenure",
    "timesinsuspense",
    "log_income",
    "log_totinsuramt",
)
BINARY_FEATURES = tuple(
    name for name in CANDIDATE_FEATURES if name not in CONTINUOUS_FEATURES
)

# Each group holds the indicator columns of one categorical variable.
STATUS_GROUP_FEATURES = tuple(
    name for name in CANDIDATE_FEATURES if name.startswith("statusgroup_split35___")
)
SUSPENSE_REASON_FEATURES = tuple(
    name for name in CANDIDATE_FEATURES if name.startswith("suspensereason_")
)

# The baseline model for comparisons, and the fixed initial feature set for reproducible searches.
BASELINE_FEATURES = (
    "banker_performance",
    "creditscore",
    "dti",
    "interestrate",
    "requiredpts",
    "ispurchaseloan",
)
FIRST_THIRD_FEATURES = CANDIDATE_FEATURES[:15]

BACK_TEST_PERIOD = Period.of("2017-10-01", "2017-12-31")
TRAIN_PERIOD = Period.of("2018-01-01", "2019-08-31")
TEST_PERIOD = Period.of("2019-01-01", "2020-04-10")

# The part of the test period that does not overlap training, and its validation/holdout split.
OUT_OF_TIME_PERIOD = Period.of("2019-09-01", "2020-04-10")
VALIDATION_PERIOD = Period.of("2019-09-01", "2019-12-31")
HOLDOUT_PERIOD = Period.of("2020-01-01", "2020-04-10")

FULL_PORTFOLIO_STUDY = Study(
    CANDIDATE_FEATURES,
    {TRAIN: TRAIN_PERIOD, TEST: TEST_PERIOD},
    pass_through=PASS_THROUGH_COLUMNS,
)

# 15-year government loans: the full segment, and returning clients' loans that are appraised and not in suspense.
GOVT_STUDY = replace(FULL_PORTFOLIO_STUDY, segment="hedgegroup = 'GOVT_15YR'")
RETURNING_GOVT_STUDY = replace(
    FULL_PORTFOLIO_STUDY,
    segment="hedgegroup = 'GOVT_15YR' and hassuspense = 0 and nothasappraisalvalue = 0 and retentionclient = 1",
)

# Adjustable-rate loans: the full segment, and approved loans with no pending appraisal.
ARM_STUDY = replace(
    FULL_PORTFOLIO_STUDY,
    segment="submodel = 'ARM' and hedgegroup in ('GARM_30YR', 'ARM_30YR')",
)
READY_ARM_STUDY = replace(
    FULL_PORTFOLIO_STUDY,
    segment=(
        "submodel = 'ARM' and hedgegroup in ('GARM_30YR', 'ARM_30YR') and status = '35'"
        " and (statusgroup_split35___approved_appraised = 1 or noappraisalrequired = 1)"
    ),
)
