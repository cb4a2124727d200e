-- The 44 measures per week and practice, counted from the patient-week panel.
WITH counts AS (
    SELECT year_week, practice_id,
        count(*) AS total_denominator,
        count(*) FILTER (prevalent) AS asthma_prevalence,
        count(*) FILTER (incident) AS asthma_incidence,
        count(*) FILTER (prevalent AND sex = 'M') AS asthma_male,
        count(*) FILTER (prevalent AND sex = 'F') AS asthma_female,
        count(*) FILTER (prevalent AND age_band = '00to04') AS asthma_00to04,
        count(*) FILTER (prevalent AND age_band = '05to15') AS asthma_05to15,
        count(*) FILTER (prevalent AND age_band = '16to64') AS asthma_16to64,
        count(*) FILTER (prevalent AND age_band = '65Plus') AS asthma_65plus,
        count(*) FILTER (exacerbation_class <> 'None') AS asthma_exacerbations,
        count(*) FILTER (exacerbation_class = 'EmergencyDeptAttendance') AS emergency_dept_attendance,
        count(*) FILTER (exacerbation_class = 'HospitalAdmission') AS hospital_admission,
        count(*) FILTER (exacerbation_class = 'Prednisolone') AS prednisolone,
        count(*) FILTER (exacerbation_class = 'AsthmaAttack') AS asthma_attack,
        count(*) FILTER (prevalent AND exacerbation_class = 'None') AS no_exacerbations,
        count(*) FILTER (exacerbation_class = 'EmergencyDeptAttendance' AND sex = 'M')
            AS emergency_dept_attendance_male,
        count(*) FILTER (exacerbation_class = 'HospitalAdmission' AND sex = 'M') AS hospital_admission_male,
        count(*) FILTER (exacerbation_class = 'Prednisolone' AND sex = 'M') AS prednisolone_male,
        count(*) FILTER (exacerbation_class = 'AsthmaAttack' AND sex = 'M') AS asthma_attack_male,
        count(*) FILTER (exacerbation_class = 'EmergencyDeptAttendance' AND sex = 'F')
            AS emergency_dept_attendance_female,
        count(*) FILTER (exacerbation_class = 'HospitalAdmission' AND sex = 'F') AS hospital_admission_female,
        count(*) FILTER (exacerbation_class = 'Prednisolone' AND sex = 'F') AS prednisolone_female,
        count(*) FILTER (exacerbation_class = 'AsthmaAttack' AND sex = 'F') AS asthma_attack_female,
        count(*) FILTER (plan_given) AS asthma_management_plan_given,
        count(*) FILTER (plan_declined) AS no_asthma_management_plan,
        count(*) FILTER (reviewed) AS asthma_review_in_last_12_months,
        count(*) FILTER (prevalent AND smoking_status = 'ActiveSmoker') AS asthma_active_smoker,
        count(*) FILTER (prevalent AND smoking_status = 'Non-smoker') AS asthma_non_smoker,
        count(*) FILTER (prevalent AND smoking_status = 'Ex-Smoker') AS asthma_ex_smoker,
        count(*) FILTER (prevalent AND smoking_status = 'Unknown') AS asthma_unknown_smoker_status,
        count(*) FILTER (sex = 'M') AS population_male,
        count(*) FILTER (sex = 'F') AS population_female,
        count(*) FILTER (age_band = '00to04') AS population_00to04,
        count(*) FILTER (age_band = '05to15') AS population_05to15,
        count(*) FILTER (age_band = '16to64') AS population_16to64,
        count(*) FILTER (age_band = '65Plus') AS population_65plus,
        count(*) FILTER (smoking_status = 'ActiveSmoker') AS population_active_smoker,
        count(*) FILTER (smoking_status = 'Non-smoker') AS population_non_smoker,
        count(*) FILTER (smoking_status = 'Ex-Smoker') AS population_ex_smoker,
        count(*) FILTER (prevalent AND vaccinated AND age_band = '65Plus') AS asthma_pneumo_vaccine_65plus,
        coalesce(sum(relievers), 0)::BIGINT AS inhaled_relievers,
        coalesce(sum(preventers), 0)::BIGINT AS preventers
    FROM patient_week_features
    GROUP BY year_week, practice_id
)
SELECT year_week, iso_year, iso_week, week_start, week_end, c.* EXCLUDE (year_week),
    network.ratio_sd_including, own.ratio_sd_excluding
FROM counts c
JOIN reporting_weeks USING (year_week)
LEFT JOIN (SELECT DISTINCT year_week, ratio_sd_including FROM ratio_deviations) network USING (year_week)
LEFT JOIN ratio_deviations own USING (year_week, practice_id)
