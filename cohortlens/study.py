"""Constants, published measures and configuration for the asthma study."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from cohortlens.functions.dates import week_number

# Category names, matching the conditions and drug classes in the rule library.
INFECTIONS = (
    "UpperRespiratoryInfection",
    "InfluenzaLikeIllness",
    "LowerRespiratoryInfection",
)
ATTACK = "AsthmaExacerbation"
REVIEW = "AsthmaReview"
PLAN_GIVEN = "AsthmaManagementPlan"
PLAN_DECLINED = "AsthmaManagementNoPlan"
ADMISSION = "HospitalAdmission"
CASUALTY = "SeenInHospitalCasualty"
PREVENTER = "CorticosteroidsInhaled"
RELIEVERS = ("Antimuscarinics", "Beta2AdrenoceptorAgonistsSelective")
PREDNISOLONE = "Prednisolone"

CARE = (REVIEW, PLAN_GIVEN, PLAN_DECLINED)
HOSPITAL_CONTACTS = (ADMISSION, CASUALTY)
TRIGGERS = (ATTACK, PREDNISOLONE)
INHALERS = (PREVENTER, *RELIEVERS)
CLINICAL_CATEGORIES = (*INFECTIONS, ATTACK, *CARE, *HOSPITAL_CONTACTS)
DRUG_CATEGORIES = (*INHALERS, PREDNISOLONE)
CATEGORIES = (*CLINICAL_CATEGORIES, *DRUG_CATEGORIES)

# Labels in the input tables, lowercased for comparison.
ASTHMA_REGISTER = "asthma"
USAGE_SCRIPT = "practiceusage"
VENDOR_SYSTEM = "emis web"
REPEAT_ISSUE = "r"

# Minimum age for each age band.
AGE_BANDS = {"00to04": 0, "05to15": 5, "16to64": 16, "65Plus": 65}
VACCINE_AGE_BAND = "65Plus"
MAX_AGE = 120

# Smoking statuses in order of precedence, used to break ties between records on the same day.
ACTIVE_SMOKER, NON_SMOKER, EX_SMOKER = SMOKING_STATUSES = (
    "ActiveSmoker",
    "Non-smoker",
    "Ex-Smoker",
)
UNKNOWN_SMOKER = "Unknown"

# Exacerbation classes from most to least severe, each mapped to the flag that determines it.
EXACERBATION_CLASSES = {
    "EmergencyDeptAttendance": "casualty",
    "HospitalAdmission": "admission",
    "Prednisolone": "prednisolone",
    "AsthmaAttack": "attack",
}
NO_EXACERBATION = "None"


@dataclass(frozen=True)
class Measure:
    """A published rate, defined by its name and its numerator and denominator columns in the practice-week table."""

    name: str
    numerator: str
    denominator: str


PREVALENCE = Measure("AsthmaPrevalence", "asthma_prevalence", "total_denominator")
EXACERBATION_RATE = Measure(
    "AsthmaExacerbations", "asthma_exacerbations", "asthma_prevalence"
)
AGE_BAND_MEASURES = {
    band: Measure(
        f"Asthma{band}", f"asthma_{band.lower()}", f"population_{band.lower()}"
    )
    for band in AGE_BANDS
}
STANDARDISED_MEASURE = "StandardisedAsthmaRate"

MEASURES = (
    PREVALENCE,
    Measure("AsthmaIncidence", "asthma_incidence", "total_denominator"),
    Measure("AsthmaMale", "asthma_male", "population_male"),
    Measure("AsthmaFemale", "asthma_female", "population_female"),
    *AGE_BAND_MEASURES.values(),
    EXACERBATION_RATE,
    Measure(
        "EmergencyDeptAttendance", "emergency_dept_attendance", "asthma_prevalence"
    ),
    Measure("HospitalAdmission", "hospital_admission", "asthma_prevalence"),
    Measure("Prednisolone", "prednisolone", "asthma_prevalence"),
    Measure("AsthmaAttack", "asthma_attack", "asthma_prevalence"),
    Measure("AsthmaActiveSmoker", "asthma_active_smoker", "asthma_prevalence"),
    Measure("AsthmaExSmoker", "asthma_ex_smoker", "asthma_prevalence"),
    Measure("AsthmaNonSmoker", "asthma_non_smoker", "asthma_prevalence"),
    Measure(
        "AsthmaManagementPlanGiven", "asthma_management_plan_given", "asthma_prevalence"
    ),
    Measure("NoAsthmaManagementPlan", "no_asthma_management_plan", "asthma_prevalence"),
    Measure(
        "AsthmaReviewInLast12Months",
        "asthma_review_in_last_12_months",
        "asthma_prevalence",
    ),
    Measure(
        "AsthmaPneumoVaccine65Plus", "asthma_pneumo_vaccine_65plus", "asthma_65plus"
    ),
)

# Computed every week, but published only on request.
ADDITIONAL_MEASURES = (
    Measure(
        "EmergencyDeptAttendanceMale", "emergency_dept_attendance_male", "asthma_male"
    ),
    Measure("HospitalAdmissionMale", "hospital_admission_male", "asthma_male"),
    Measure("PrednisoloneMale", "prednisolone_male", "asthma_male"),
    Measure("AsthmaAttackMale", "asthma_attack_male", "asthma_male"),
    Measure(
        "EmergencyDeptAttendanceFemale",
        "emergency_dept_attendance_female",
        "asthma_female",
    ),
    Measure("HospitalAdmissionFemale", "hospital_admission_female", "asthma_female"),
    Measure("PrednisoloneFemale", "prednisolone_female", "asthma_female"),
    Measure("AsthmaAttackFemale", "asthma_attack_female", "asthma_female"),
    Measure(
        "AsthmaUnknownSmokerStatus", "asthma_unknown_smoker_status", "asthma_prevalence"
    ),
    Measure("PopulationActiveSmoker", "population_active_smoker", "total_denominator"),
    Measure("PopulationNonSmoker", "population_non_smoker", "total_denominator"),
    Measure("PopulationExSmoker", "population_ex_smoker", "total_denominator"),
)

# Age band weights for the standard population and for its revision, which reflects an older population.
STANDARD_POPULATION = {"00to04": 0.06, "05to15": 0.13, "16to64": 0.62, "65Plus": 0.19}
REVISED_POPULATION = {"00to04": 0.05, "05to15": 0.11, "16to64": 0.60, "65Plus": 0.24}


@dataclass(frozen=True)
class StudyConfig:
    """Configuration for a study run.

    Attributes:
        start: Reporting begins in the week containing this date. Prescriptions are included from this date, and
            coded events from a year earlier so that annual reviews are available for the first weeks.
        lead_in_weeks: Weeks of registration required before a reporting week. Smoking status is taken as of
            the start of the lead-in, and a diagnosis within it counts as a new case.
        exacerbation_lookback_weeks: Number of subsequent weeks in which an attack or prednisolone issue still counts.
        hospital_link_days: Maximum days before or after such a trigger for a hospital contact to be linked to it.
        episode_gap_days: Maximum gap between two triggers in the same episode.
        inhaler_lookback_weeks: Number of prior weeks of prescriptions included in a week's inhaler ratio.
        vendor_coded_drugs: Drug classes that are looked up by vendor code as well as by product code.
        standard_population: Weight of each age band in standardised rates.
        measures: Crude rates to publish.
    """

    start: date = date(2019, 1, 1)
    lead_in_weeks: int = 12
    exacerbation_lookback_weeks: int = 4
    hospital_link_days: int = 7
    episode_gap_days: int = 28
    inhaler_lookback_weeks: int = 0
    vendor_coded_drugs: tuple[str, ...] = DRUG_CATEGORIES
    standard_population: Mapping[str, float] = field(
        default_factory=STANDARD_POPULATION.copy
    )
    measures: tuple[Measure, ...] = MEASURES

    @property
    def first_week(self) -> int:
        """The sequential week number of the first reporting week."""
        return week_number(self.start)

    @property
    def events_start(self) -> date:
        """The earliest date from which coded events are included."""
        day = 28 if (self.start.month, self.start.day) == (2, 29) else self.start.day
        return date(self.start.year - 1, self.start.month, day)
