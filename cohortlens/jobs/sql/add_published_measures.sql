-- The twelve further measures, published like the standard ones.
-- swap: measure_columns = further_measure_columns
SELECT * FROM publish_rates WHERE measure <> 'StandardisedAsthmaRate'
