-- The study's nine clinical conditions.
SELECT unnest([
    'UpperRespiratoryInfection', 'InfluenzaLikeIllness', 'LowerRespiratoryInfection', 'AsthmaExacerbation',
    'AsthmaReview', 'AsthmaManagementPlan', 'AsthmaManagementNoPlan', 'HospitalAdmission', 'SeenInHospitalCasualty'
]) AS category
