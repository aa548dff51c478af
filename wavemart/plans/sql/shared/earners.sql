-- Workers who reported earnings.
SELECT *, c01012 AS earnings FROM people WHERE c001 = 1 AND c01012 > 0
