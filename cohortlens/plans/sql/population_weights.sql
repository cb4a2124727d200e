-- The share of each age band in the standard population.
SELECT *
FROM (
    VALUES ('Asthma00to04', 0.06), ('Asthma05to15', 0.13), ('Asthma16to64', 0.62), ('Asthma65Plus', 0.19)
) weights(measure, weight)
