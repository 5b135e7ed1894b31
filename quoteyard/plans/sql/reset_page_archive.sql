-- uses: nonqual_shares
SELECT *, false AS touched FROM page_archive ANTI JOIN nonqual_shares USING (secid)
UNION ALL
SELECT secid, NULL, NULL, NULL, false, coalesce(a.sys_created, TIMESTAMP '2024-08-01'),
    CASE WHEN a.sys_created IS NOT NULL THEN TIMESTAMP '2024-08-01' END, true
FROM nonqual_shares LEFT JOIN page_archive a USING (secid)
