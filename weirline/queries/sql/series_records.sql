-- The final records that belong to a series: a point, a test and a unit.
-- uses: final_records
SELECT * FROM final_records WHERE point_code IS NOT NULL AND test_name IS NOT NULL AND unit IS NOT NULL
