-- uses: reviewed_detail
SELECT * FROM reviewed_detail
