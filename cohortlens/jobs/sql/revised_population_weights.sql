-- The share of each age band in the revised standard population.
SELECT *
FROM (
    VALUES ('Asthma00to04', 0.05), ('Asthma05to15', 0.11), ('Asthma16to64', 0.60), ('Asthma65Plus', 0.24)
) weights(measure, weight)
