-- Each further measure with the column of its denominator.
SELECT unnest(measures) AS measure, denominator_column
FROM (VALUES
    (['EmergencyDeptAttendanceMale', 'HospitalAdmissionMale', 'PrednisoloneMale', 'AsthmaAttackMale'], 'asthma_male'),
    (['EmergencyDeptAttendanceFemale', 'HospitalAdmissionFemale', 'PrednisoloneFemale', 'AsthmaAttackFemale'],
        'asthma_female'),
    (['AsthmaUnknownSmokerStatus'], 'asthma_prevalence'),
    (['PopulationActiveSmoker', 'PopulationNonSmoker', 'PopulationExSmoker'], 'total_denominator')
) listed(measures, denominator_column)
