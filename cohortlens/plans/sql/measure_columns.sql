-- Each standard measure with the column of its denominator. Its numerator is the like-named column.
SELECT unnest(measures) AS measure, denominator_column
FROM (VALUES
    (['AsthmaPrevalence', 'AsthmaIncidence'], 'total_denominator'),
    (['AsthmaMale'], 'population_male'),
    (['AsthmaFemale'], 'population_female'),
    (['Asthma00to04'], 'population_00to04'),
    (['Asthma05to15'], 'population_05to15'),
    (['Asthma16to64'], 'population_16to64'),
    (['Asthma65Plus'], 'population_65plus'),
    (['AsthmaPneumoVaccine65Plus'], 'asthma_65plus'),
    ([
        'AsthmaExacerbations', 'EmergencyDeptAttendance', 'HospitalAdmission', 'Prednisolone', 'AsthmaAttack',
        'AsthmaActiveSmoker', 'AsthmaExSmoker', 'AsthmaNonSmoker', 'AsthmaManagementPlanGiven',
        'NoAsthmaManagementPlan', 'AsthmaReviewInLast12Months'
    ], 'asthma_prevalence')
) listed(measures, denominator_column)
