-- State FIPS codes of the state dimension outside the 52 accepted codes.
SELECT state_fips, count(*) AS occurrences
FROM dim_state
WHERE state_fips IS NOT NULL AND state_fips NOT IN (
    '01', '02', '04', '05', '06', '08', '09', '10', '11', '12', '13', '15', '16', '17', '18', '19',
    '20', '21', '22', '23', '24', '25', '26', '27', '28', '29', '30', '31', '32', '33', '34', '35',
    '36', '37', '38', '39', '40', '41', '42', '44', '45', '46', '47', '48', '49', '50', '51', '53',
    '54', '55', '56', '72')
GROUP BY state_fips
