-- Prescriptions with their product code as a number, where it is one.
SELECT *,
    CASE WHEN regexp_full_match(trim(product_code, ' '), '[+-]?[0-9]+')
        THEN TRY_CAST(trim(product_code, ' ') AS BIGINT) END AS product_id
FROM prescriptions
