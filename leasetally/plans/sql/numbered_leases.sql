SELECT row_number() OVER (ORDER BY l) AS lease_no, * FROM leases l
