-- A run that is rolled back leaves the golden rows of the run before it.
-- uses: full_refresh
SELECT * FROM full_refresh
