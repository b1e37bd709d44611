-- uses: staged_outliers
SELECT * EXCLUDE (scope) RENAME (member AS measure) FROM staged_outliers WHERE scope = 'measure'
