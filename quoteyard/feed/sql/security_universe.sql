-- uses: nonqual_shares
SELECT DISTINCT secid FROM nonqual_shares
