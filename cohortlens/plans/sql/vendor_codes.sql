-- The vendor's codes of each drug class.
SELECT category, vendor_code, min(description) AS term
FROM drug_rules
WHERE element = 'vendor' AND vendor_code <> ''
GROUP BY ALL
